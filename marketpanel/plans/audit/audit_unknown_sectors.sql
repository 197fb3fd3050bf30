-- Loadable tickers of unknown sector.
-- uses: audit_report
SELECT ticker FROM audit_report WHERE check_name = 'unknown_sector'
