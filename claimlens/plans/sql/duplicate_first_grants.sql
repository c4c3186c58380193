-- Applications with several first grants.
WITH led_apps AS (
    SELECT * FROM applications
    WHERE ipr_type = 'PI'
      AND appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
),
all_grants AS (
    SELECT * FROM publications
    WHERE publn_first_grant = 1 AND appln_id IN (SELECT appln_id FROM led_apps)
)
SELECT appln_id, count(*) AS grants, count(*) FILTER (WHERE publn_auth = 'US') AS us_grants
FROM all_grants GROUP BY appln_id HAVING count(*) > 1
