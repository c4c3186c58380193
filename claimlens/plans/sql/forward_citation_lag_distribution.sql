-- Yearly histogram of forward-citation lags (floor of days / 365.25) with litigated counts,
-- share and cumulative share.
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
hist AS (
    SELECT CAST(FLOOR(l.lag_days / CAST(365.25 AS DOUBLE)) AS INTEGER) AS lag_year,
           COUNT(*) AS citations,
           SUM(CASE WHEN c.litigated = 1 THEN 1 ELSE 0 END) AS litigated_citations
    FROM lags l
    LEFT JOIN cohort c ON c.pat_publn_id = l.cited_pat_publn_id
    GROUP BY 1
)
SELECT lag_year,
       CAST(citations AS BIGINT) AS citations,
       CAST(litigated_citations AS BIGINT) AS litigated_citations,
       CAST(citations AS DOUBLE) / SUM(citations) OVER () AS share,
       CAST(SUM(citations) OVER (ORDER BY lag_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / SUM(citations) OVER () AS cumulative_share
FROM hist
