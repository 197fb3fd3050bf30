-- The daily rows of the assets that pass.
-- uses: clean_panel, screened_assets
SELECT * FROM clean_panel WHERE ticker IN (SELECT ticker FROM screened_assets WHERE fault IS NULL)
