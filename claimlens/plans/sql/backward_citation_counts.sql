-- Distinct cited ids per cohort patent.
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
bck_edges AS (
    SELECT * FROM citations WHERE pat_publn_id IN (SELECT pat_publn_id FROM cohort)
),
bck_counts AS (
    SELECT pat_publn_id, count(DISTINCT cited_pat_publn_id) AS bck_cit FROM bck_edges GROUP BY pat_publn_id
)
SELECT * FROM bck_counts
