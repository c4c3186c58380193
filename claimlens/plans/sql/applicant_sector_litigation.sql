-- Cohort patents, litigated ones and the litigation rate per applicant sector; a patent
-- counts in each sector among its applicants, and under a null sector when it has none.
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
sectors AS (
    SELECT DISTINCT l.pat_publn_id, p.psn_sector
    FROM links l JOIN persons p ON p.person_id = l.person_id
    WHERE l.applt_seq_nr <> 0
)
SELECT s.psn_sector,
       CAST(COUNT(*) AS BIGINT) AS patents,
       CAST(SUM(CASE WHEN c.litigated = 1 THEN 1 ELSE 0 END) AS BIGINT) AS litigated,
       CAST(SUM(CASE WHEN c.litigated = 1 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS litigation_rate
FROM cohort c
LEFT JOIN sectors s ON s.pat_publn_id = c.pat_publn_id
GROUP BY s.psn_sector
