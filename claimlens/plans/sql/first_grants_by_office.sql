-- Triad first grants per office and in total.
WITH led_apps AS (
    SELECT * FROM applications
    WHERE ipr_type = 'PI'
      AND appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
)
SELECT o.publn_auth, CAST(count(t.pat_publn_id) AS BIGINT) AS grants
FROM (VALUES ('US'), ('JP'), ('EP')) o(publn_auth)
LEFT JOIN (SELECT * FROM publications WHERE publn_first_grant = 1 AND publn_auth IN ('US', 'JP', 'EP')
           AND appln_id IN (SELECT appln_id FROM led_apps)) t ON t.publn_auth = o.publn_auth
GROUP BY o.publn_auth
UNION ALL
SELECT 'ALL', count(*) FROM publications WHERE publn_first_grant = 1 AND publn_auth IN ('US', 'JP', 'EP')
  AND appln_id IN (SELECT appln_id FROM led_apps)
