-- Trend chart series.
WITH led_apps AS (
    SELECT * FROM applications
    WHERE ipr_type = 'PI'
      AND appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
),
all_grants AS (
    SELECT * FROM publications
    WHERE publn_first_grant = 1 AND appln_id IN (SELECT appln_id FROM led_apps)
)
SELECT * FROM (
    SELECT CAST(year(publn_date) AS INTEGER) AS year, publn_auth, count(publn_nr) AS n
    FROM all_grants GROUP BY year(publn_date), publn_auth
) y WHERE publn_auth IN ('CN', 'TW', 'JP', 'EP', 'KR', 'US') AND year > 1980 AND year < 2014
