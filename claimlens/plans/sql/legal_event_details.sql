-- Cohort x event x code with the impact score.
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
),
details AS (
    SELECT c.pat_publn_id, c.appln_id, e.lec_id, k.impact,
           CAST(CASE rtrim(k.impact) WHEN '+' THEN 1 WHEN '' THEN 0 WHEN '-' THEN -1 END AS INTEGER) AS impact_num
    FROM cohort c
    JOIN legal_events e ON e.appln_id = c.appln_id
    JOIN legal_codes k ON k.lec_id = e.lec_id
)
SELECT * FROM details
