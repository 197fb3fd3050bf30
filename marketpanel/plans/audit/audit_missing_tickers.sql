-- List entries that cannot be loaded.
-- uses: audit_report
SELECT ticker FROM audit_report WHERE check_name = 'missing'
