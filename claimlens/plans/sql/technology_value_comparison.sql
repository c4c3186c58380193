-- Litigated and other US invention patents side by side for every technology.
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
)
SELECT technology, count(*) AS patents, sum(litigated) AS litigated, sum(litigated) / count(*) AS litigation_rate,
       avg(coalesce(publn_claims, 0)) FILTER (litigated = 1) AS claims_litigated,
       avg(coalesce(publn_claims, 0)) FILTER (litigated = 0) AS claims_other,
       avg(coalesce(fwd_cit, 0)) FILTER (litigated = 1) AS fwd_litigated,
       avg(coalesce(fwd_cit, 0)) FILTER (litigated = 0) AS fwd_other
FROM cohort JOIN technologies USING (appln_id) LEFT JOIN fwd_counts USING (pat_publn_id)
GROUP BY technology
