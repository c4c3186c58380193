-- The analysis table.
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
bck_edges AS (
    SELECT * FROM citations WHERE pat_publn_id IN (SELECT pat_publn_id FROM cohort)
),
bck_counts AS (
    SELECT pat_publn_id, count(DISTINCT cited_pat_publn_id) AS bck_cit FROM bck_edges GROUP BY pat_publn_id
),
sci_counts AS (
    SELECT pat_publn_id, count(DISTINCT npl_publn_id) AS sci_cit
    FROM bck_edges WHERE npl_citn_seq_nr <> 0 GROUP BY pat_publn_id
),
app_classes AS (
    SELECT * FROM classifications
    WHERE appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
),
ipc_counts AS (
    SELECT appln_id, count(ipc_class_symbol) AS ipc FROM app_classes GROUP BY appln_id
),
links AS (
    SELECT * FROM person_links WHERE pat_publn_id IN (SELECT pat_publn_id FROM cohort)
),
patentee_counts AS (
    SELECT pat_publn_id, count(*) AS patentees FROM links WHERE applt_seq_nr <> 0 GROUP BY pat_publn_id
),
inventor_counts AS (
    SELECT pat_publn_id, count(*) AS inventors FROM links WHERE invt_seq_nr <> 0 GROUP BY pat_publn_id
),
details AS (
    SELECT c.pat_publn_id, c.appln_id, e.lec_id, k.impact,
           CAST(CASE rtrim(k.impact) WHEN '+' THEN 1 WHEN '' THEN 0 WHEN '-' THEN -1 END AS INTEGER) AS impact_num
    FROM cohort c
    JOIN legal_events e ON e.appln_id = c.appln_id
    JOIN legal_codes k ON k.lec_id = e.lec_id
),
legal_sums AS (
    SELECT appln_id,
           CAST(CASE WHEN count(impact_num) = count(*) THEN sum(impact_num) END AS BIGINT) AS legal_sum_impact
    FROM details GROUP BY appln_id
),
countries AS (
    SELECT DISTINCT l.pat_publn_id, p.person_ctry_code
    FROM links l JOIN persons p ON p.person_id = l.person_id
    WHERE l.applt_seq_nr <> 0
),
continents AS (
    SELECT c.pat_publn_id, c.person_ctry_code, cc.continent
    FROM countries c LEFT JOIN country_continent cc ON cc.iso2 = c.person_ctry_code
),
pub_continent AS (
    SELECT pat_publn_id,
           CASE WHEN label IS NULL OR label IN ('Africa', 'Oceania') THEN 'other' ELSE label END AS continent
    FROM (
        SELECT pat_publn_id,
               CASE WHEN count(*) > 1 THEN 'multi-continent' ELSE max(continent) END AS label
        FROM (SELECT DISTINCT pat_publn_id, continent FROM continents) pairs
        GROUP BY pat_publn_id
    ) labels
),
analysis AS (
    SELECT c.appln_id, c.pat_publn_id, c.litigated, a.appln_filing_date, c.publn_date,
           CAST(coalesce(c.publn_claims, 0) AS INTEGER) AS publn_claims,
           CAST(coalesce(f.fwd_cit, 0) AS BIGINT) AS fwd_cit,
           CAST(coalesce(b.bck_cit, 0) AS BIGINT) AS bck_cit,
           CAST(coalesce(s.sci_cit, 0) AS BIGINT) AS sci_cit,
           CAST(coalesce(i.ipc, 0) AS BIGINT) AS ipc,
           CAST(coalesce(pt.patentees, 0) AS BIGINT) AS patentees,
           CAST(coalesce(iv.inventors, 0) AS BIGINT) AS inventors,
           CAST(coalesce(a.docdb_family_size, 0) AS INTEGER) AS docdb_family_size,
           CAST(coalesce(ls.legal_sum_impact, 0) AS BIGINT) AS legal_sum_impact,
           coalesce(pc.continent, 'other') AS continent
    FROM cohort c
    LEFT JOIN applications a ON a.appln_id = c.appln_id
    LEFT JOIN fwd_counts f ON f.pat_publn_id = c.pat_publn_id
    LEFT JOIN bck_counts b ON b.pat_publn_id = c.pat_publn_id
    LEFT JOIN sci_counts s ON s.pat_publn_id = c.pat_publn_id
    LEFT JOIN ipc_counts i ON i.appln_id = c.appln_id
    LEFT JOIN patentee_counts pt ON pt.pat_publn_id = c.pat_publn_id
    LEFT JOIN inventor_counts iv ON iv.pat_publn_id = c.pat_publn_id
    LEFT JOIN legal_sums ls ON ls.appln_id = c.appln_id
    LEFT JOIN pub_continent pc ON pc.pat_publn_id = c.pat_publn_id
)
SELECT * FROM analysis
