-- Forward citations lost in dating.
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
fwd_edges AS (
    SELECT * FROM citations WHERE cited_pat_publn_id IN (SELECT pat_publn_id FROM cohort)
),
dated AS (
    SELECT e.pat_publn_id AS citing_publn_id,
           p1.appln_id AS citing_appln_id,
           e.cited_pat_publn_id,
           p2.appln_id AS cited_pat_appln_id,
           a1.appln_filing_date AS citing_appln_filing_date,
           a2.appln_filing_date AS cited_appln_filing_date
    FROM fwd_edges e
    JOIN publications p1 ON p1.pat_publn_id = e.pat_publn_id
    JOIN applications a1 ON a1.appln_id = p1.appln_id
    JOIN publications p2 ON p2.pat_publn_id = e.cited_pat_publn_id
    JOIN applications a2 ON a2.appln_id = p2.appln_id
)
SELECT e.edges, d.dated, e.edges - d.dated AS lost, u.unresolved_citing
FROM (SELECT count(*) AS edges FROM fwd_edges) e,
     (SELECT count(*) AS dated FROM dated) d,
     (SELECT count(*) AS unresolved_citing FROM fwd_edges f
      WHERE NOT EXISTS (SELECT 1 FROM publications p JOIN applications a ON a.appln_id = p.appln_id
                        WHERE p.pat_publn_id = f.pat_publn_id)) u
