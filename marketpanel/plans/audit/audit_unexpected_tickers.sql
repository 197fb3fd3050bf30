-- Loadable tickers that are not listed.
-- uses: audit_report
SELECT ticker FROM audit_report WHERE check_name = 'unexpected'
