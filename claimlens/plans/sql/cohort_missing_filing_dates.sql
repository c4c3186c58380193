-- Cohort rows lacking a known filing date.
WITH led_apps AS (
    SELECT * FROM applications
    WHERE ipr_type = 'PI'
      AND appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
),
cohort AS (
    SELECT p.*,
           CAST(CASE WHEN p.appln_id IN (SELECT appln_id FROM litigation WHERE appln_id IS NOT NULL)
                     THEN 1 ELSE 0 END AS INTEGER) AS litigated
    FROM publications p
    WHERE p.publn_first_grant = 1 AND p.publn_auth = 'US'
      AND p.appln_id IN (SELECT appln_id FROM led_apps)
)
SELECT c.pat_publn_id, c.appln_id, a.appln_filing_date
FROM cohort c LEFT JOIN applications a ON a.appln_id = c.appln_id
WHERE a.appln_filing_date IS NULL OR a.appln_filing_date = DATE '9999-12-31'
