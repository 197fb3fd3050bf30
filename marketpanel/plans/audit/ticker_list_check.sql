-- The list's distinct entries and their form.
WITH entries AS (
    SELECT ticker, count(*) AS n_entries,
           translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS canonical
    FROM ticker_list GROUP BY ticker
)
SELECT *, count(*) OVER (PARTITION BY canonical) AS n_spellings,
       regexp_full_match(ticker, '[A-Z0-9]+(-[A-Z0-9]+)?(\.L)?') IS TRUE AS well_formed,
       (right(ticker, 2) IN ('.L', '.l')) IS TRUE AS is_uk
FROM entries
