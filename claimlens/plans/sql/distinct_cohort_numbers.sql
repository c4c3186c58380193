-- Distinct publication numbers of the cohort, overall and after 2000-01-01.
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
SELECT count(DISTINCT publn_nr) AS numbers,
       count(DISTINCT CASE WHEN publn_date > DATE '2000-01-01' THEN publn_nr END) AS numbers_after
FROM cohort
