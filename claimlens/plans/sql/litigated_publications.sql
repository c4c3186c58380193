-- Cohort rows once per litigation list entry.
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
SELECT c.pat_publn_id, c.publn_auth, c.publn_nr, c.publn_kind, c.appln_id, c.publn_lg, c.publn_date, c.publn_first_grant, c.publn_claims
FROM cohort c JOIN litigation l ON l.appln_id = c.appln_id
