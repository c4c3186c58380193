-- Patent families behind the cohort with their offices, litigation and citations between families.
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
starts AS (
    SELECT docdb_family_id AS id, count(*) AS applications, count(DISTINCT appln_auth) AS offices,
           CAST(bool_or(appln_id IN (SELECT appln_id FROM litigation)) AS INTEGER) AS litigated,
           min(nullif(appln_filing_date, DATE '9999-12-31')) AS first_filing
    FROM applications GROUP BY docdb_family_id
),
documents AS (SELECT p.pat_publn_id, a.docdb_family_id AS id FROM publications p JOIN applications a USING (appln_id)),
links AS (
    SELECT DISTINCT a.id AS citing, b.id AS cited
    FROM citations c JOIN documents a ON a.pat_publn_id = c.pat_publn_id JOIN documents b ON b.pat_publn_id = c.cited_pat_publn_id
    WHERE c.cited_pat_publn_id <> 0 AND a.id <> b.id
),
cites AS (SELECT citing AS id, count(*) AS n FROM links GROUP BY citing),
cited AS (
    SELECT l.cited AS id, count(*) AS n FROM links l JOIN starts a ON a.id = l.citing JOIN starts b ON b.id = l.cited
    WHERE a.first_filing - b.first_filing < 1830 GROUP BY l.cited
)
SELECT s.id AS docdb_family_id, s.applications, s.offices, s.litigated, s.first_filing, coalesce(c.n, 0) AS cites, coalesce(d.n, 0) AS cited_by
FROM starts s LEFT JOIN cites c ON c.id = s.id LEFT JOIN cited d ON d.id = s.id
WHERE s.id IN (SELECT a.docdb_family_id FROM cohort JOIN applications a USING (appln_id))
