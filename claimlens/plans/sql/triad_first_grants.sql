-- First grants of LED inventions at the US, Japanese and European offices.
WITH led_apps AS (
    SELECT * FROM applications
    WHERE ipr_type = 'PI'
      AND appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
)
SELECT * FROM publications
WHERE publn_first_grant = 1 AND publn_auth IN ('US', 'JP', 'EP')
  AND appln_id IN (SELECT appln_id FROM led_apps)
