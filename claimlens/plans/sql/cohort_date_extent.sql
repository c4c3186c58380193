-- Cohort publication dates and litigation years.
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
SELECT (SELECT min(publn_date) FROM cohort) AS min_publn_date,
       (SELECT max(publn_date) FROM cohort) AS max_publn_date,
       (SELECT min(publn_year) FROM litigation) AS min_litigated_year,
       (SELECT max(publn_year) FROM litigation) AS max_litigated_year
