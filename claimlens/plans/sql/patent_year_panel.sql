-- Cohort patents by year after grant, with the citations and legal events known before each year.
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
follow AS (
    SELECT c.pat_publn_id, c.appln_id, c.publn_date,
           (SELECT min(k.case_filing_date) FROM litigation_cases k
            WHERE k.appln_id = c.appln_id AND k.case_filing_date BETWEEN c.publn_date AND DATE '2015-10-31') AS first_case
    FROM cohort c WHERE c.publn_date <= DATE '2015-10-31'
),
years AS (
    SELECT *, unnest(range(0, CAST((coalesce(first_case, DATE '2015-10-31') - publn_date) // 365 AS BIGINT) + 1)) AS year FROM follow
),
links AS (
    SELECT DISTINCT c.pat_publn_id AS citing, c.cited_pat_publn_id AS cited, p.publn_date AS seen
    FROM citations c JOIN publications p ON p.pat_publn_id = c.pat_publn_id
),
citers AS (
    SELECT y.pat_publn_id, y.year, count(*) AS n FROM years y JOIN links l ON l.cited = y.pat_publn_id AND l.seen < y.publn_date + CAST(365 * y.year AS INTEGER) GROUP BY ALL
),
events AS (
    SELECT y.pat_publn_id, y.year, count(*) AS n FROM years y JOIN legal_events e ON e.appln_id = y.appln_id AND e.prs_gazette_date < y.publn_date + CAST(365 * y.year AS INTEGER) GROUP BY ALL
)
SELECT y.pat_publn_id, y.year, CAST(coalesce((y.first_case - y.publn_date) // 365 = y.year, false) AS INTEGER) AS sued,
       coalesce(c.n, 0) AS citers, coalesce(e.n, 0) AS legal_events
FROM years y LEFT JOIN citers c USING (pat_publn_id, year) LEFT JOIN events e USING (pat_publn_id, year)
