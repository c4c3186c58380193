-- Forward citations of every US invention patent against patents of its technologies and filing year.
WITH cohort AS (
    SELECT p.*, CAST(p.appln_id IN (SELECT appln_id FROM litigation) AS INTEGER) AS litigated
    FROM publications p JOIN applications a ON a.appln_id = p.appln_id
    WHERE p.publn_first_grant = 1 AND p.publn_auth = 'US' AND a.ipr_type = 'PI'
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
technologies AS (
    SELECT DISTINCT appln_id, upper(ipc_class_symbol[1:4]) AS technology
    FROM classifications WHERE regexp_matches(ipc_class_symbol, '^[A-Za-z][0-9][0-9][A-Za-z]')
),
members AS (
    SELECT c.pat_publn_id, coalesce(f.fwd_cit, 0) AS fwd_cit, t.technology, year(a.appln_filing_date) AS year
    FROM cohort c JOIN applications a ON a.appln_id = c.appln_id JOIN technologies t ON t.appln_id = c.appln_id
    LEFT JOIN fwd_counts f ON f.pat_publn_id = c.pat_publn_id
    WHERE a.appln_filing_date <> DATE '9999-12-31'
),
placed AS (
    SELECT *, avg(fwd_cit) OVER g AS mean, (rank() OVER (PARTITION BY technology, year ORDER BY fwd_cit DESC) - 1) / count(*) OVER g AS above
    FROM members WINDOW g AS (PARTITION BY technology, year)
)
SELECT pat_publn_id, fwd_cit, avg(mean) AS expected, CASE WHEN avg(mean) > 0 THEN fwd_cit / avg(mean) END AS impact, min(above) AS share_above
FROM placed GROUP BY pat_publn_id, fwd_cit
