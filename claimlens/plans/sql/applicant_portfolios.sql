-- Cohort patents of every applicant, name variants merged by standardised name.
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
),
lags AS (
    SELECT citing_publn_id, cited_pat_publn_id,
           CAST(citing_appln_filing_date - cited_appln_filing_date AS INTEGER) AS lag_days
    FROM dated
    WHERE citing_appln_filing_date <> DATE '9999-12-31'
),
fwd_counts AS (
    SELECT cited_pat_publn_id AS pat_publn_id, count(*) AS fwd_cit
    FROM lags WHERE lag_days < 1830 GROUP BY cited_pat_publn_id
),
held AS (
    SELECT DISTINCT p.doc_std_name_id, l.pat_publn_id
    FROM person_links l JOIN persons p ON p.person_id = l.person_id WHERE l.applt_seq_nr <> 0
)
SELECT h.doc_std_name_id,
       (SELECT arg_min(coalesce(person_name, '(none)'), person_id) FROM persons p WHERE p.doc_std_name_id = h.doc_std_name_id) AS name,
       count(*) AS patents, sum(c.litigated) AS litigated, sum(c.litigated) / count(*) AS litigation_rate,
       avg(coalesce(f.fwd_cit, 0)) AS mean_fwd_cit,
       min(c.publn_date) FILTER (c.publn_date <> DATE '9999-12-31') AS first_grant,
       max(c.publn_date) FILTER (c.publn_date <> DATE '9999-12-31') AS last_grant
FROM held h JOIN cohort c ON c.pat_publn_id = h.pat_publn_id LEFT JOIN fwd_counts f ON f.pat_publn_id = h.pat_publn_id
GROUP BY h.doc_std_name_id
