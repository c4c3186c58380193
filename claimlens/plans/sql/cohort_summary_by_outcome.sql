-- Claims and dates of the cohort by outcome.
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
SELECT litigated, 'publn_claims' AS column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (SELECT c.litigated, CAST(c.publn_claims AS DOUBLE) AS v
      FROM cohort c LEFT JOIN applications a ON a.appln_id = c.appln_id) t
GROUP BY litigated
UNION ALL
SELECT litigated, 'appln_filing_date' AS column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (SELECT c.litigated, CAST(a.appln_filing_date - DATE '1970-01-01' AS DOUBLE) AS v
      FROM cohort c LEFT JOIN applications a ON a.appln_id = c.appln_id) t
GROUP BY litigated
UNION ALL
SELECT litigated, 'publn_date' AS column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (SELECT c.litigated, CAST(c.publn_date - DATE '1970-01-01' AS DOUBLE) AS v
      FROM cohort c LEFT JOIN applications a ON a.appln_id = c.appln_id) t
GROUP BY litigated
