-- Cohort patents, litigated ones and the litigation rate per filing year (null when the
-- filing date is unknown).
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
SELECT CAST(CASE WHEN a.appln_filing_date <> DATE '9999-12-31' THEN year(a.appln_filing_date) END AS INTEGER) AS filing_year,
       CAST(COUNT(*) AS BIGINT) AS patents,
       CAST(SUM(CASE WHEN c.litigated = 1 THEN 1 ELSE 0 END) AS BIGINT) AS litigated,
       CAST(SUM(CASE WHEN c.litigated = 1 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS litigation_rate
FROM cohort c
LEFT JOIN applications a ON a.appln_id = c.appln_id
GROUP BY 1
