-- Spread over technologies of what each cohort patent cites (originality) and of what cites it (generality).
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
technologies AS (
    SELECT DISTINCT appln_id, upper(ipc_class_symbol[1:4]) AS technology
    FROM classifications WHERE regexp_matches(ipc_class_symbol, '^[A-Za-z][0-9][0-9][A-Za-z]')
),
sides AS (
    SELECT DISTINCT 'cited' AS side, c.pat_publn_id AS patent, p.appln_id
    FROM citations c JOIN publications p ON p.pat_publn_id = c.cited_pat_publn_id
    WHERE c.cited_pat_publn_id <> 0 AND c.pat_publn_id IN (SELECT pat_publn_id FROM cohort)
    UNION ALL
    SELECT DISTINCT 'citing', l.cited_pat_publn_id, p.appln_id
    FROM lags l JOIN publications p ON p.pat_publn_id = l.citing_publn_id WHERE l.lag_days < 1830
),
shares AS (
    SELECT side, patent, 1 - sum(n * n) / (sum(n) * sum(n)) AS spread
    FROM (SELECT side, patent, technology, count(*) AS n FROM sides JOIN technologies USING (appln_id) GROUP BY ALL) GROUP BY side, patent
)
SELECT pat_publn_id,
       (SELECT count(*) FROM sides WHERE side = 'cited' AND patent = pat_publn_id) AS cited_applications,
       (SELECT count(*) FROM sides WHERE side = 'citing' AND patent = pat_publn_id) AS citing_applications,
       (SELECT any_value(spread) FROM shares WHERE side = 'cited' AND patent = pat_publn_id) AS originality,
       (SELECT any_value(spread) FROM shares WHERE side = 'citing' AND patent = pat_publn_id) AS generality
FROM cohort
