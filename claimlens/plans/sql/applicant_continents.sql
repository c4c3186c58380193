-- Applicant countries mapped to continents.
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
links AS (
    SELECT * FROM person_links WHERE pat_publn_id IN (SELECT pat_publn_id FROM cohort)
),
countries AS (
    SELECT DISTINCT l.pat_publn_id, p.person_ctry_code
    FROM links l JOIN persons p ON p.person_id = l.person_id
    WHERE l.applt_seq_nr <> 0
),
continents AS (
    SELECT c.pat_publn_id, c.person_ctry_code, cc.continent
    FROM countries c LEFT JOIN country_continent cc ON cc.iso2 = c.person_ctry_code
)
SELECT * FROM continents
