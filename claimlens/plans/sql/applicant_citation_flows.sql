-- Citations of cohort patents from applicant to applicant.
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
held AS (
    SELECT DISTINCT p.doc_std_name_id AS id, l.pat_publn_id
    FROM person_links l JOIN persons p ON p.person_id = l.person_id WHERE l.applt_seq_nr <> 0
),
names AS (SELECT doc_std_name_id AS id, arg_min(person_name, person_id) AS name FROM persons GROUP BY doc_std_name_id),
links AS (
    SELECT DISTINCT pat_publn_id AS citing, cited_pat_publn_id AS cited FROM citations
    WHERE cited_pat_publn_id IN (SELECT pat_publn_id FROM cohort) AND cited_pat_publn_id <> pat_publn_id
)
SELECT a.id AS citing_id, b.id AS cited_id,
       (SELECT name FROM names WHERE id = a.id) AS citing_name, (SELECT name FROM names WHERE id = b.id) AS cited_name,
       count(*) AS citations, count(DISTINCT cited) AS patents, CAST(a.id = b.id AS INTEGER) AS own,
       count(*) / (SELECT count(*) FROM links l JOIN held h ON h.pat_publn_id = l.cited WHERE h.id = b.id) AS share
FROM links JOIN held a ON a.pat_publn_id = citing JOIN held b ON b.pat_publn_id = cited
GROUP BY a.id, b.id
