-- Price rows with the macro values of exactly their date.
-- uses: attach_profiles, macro_table
SELECT * FROM attach_profiles LEFT JOIN macro_table USING (date)
