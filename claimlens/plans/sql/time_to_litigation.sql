-- Survival curve of cohort patents from grant to their first court case.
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
    SELECT c.pat_publn_id, c.publn_date,
           (SELECT min(k.case_filing_date) FROM litigation_cases k
            WHERE k.appln_id = c.appln_id AND k.case_filing_date BETWEEN c.publn_date AND DATE '2015-10-31') AS first_case
    FROM cohort c WHERE c.publn_date <= DATE '2015-10-31'
),
days AS (
    SELECT CAST(coalesce(first_case, DATE '2015-10-31') - publn_date AS INTEGER) AS days, first_case IS NOT NULL AS sued FROM follow
),
events AS (
    SELECT e.days, (SELECT count(*) FROM days d WHERE d.days >= e.days) AS at_risk, count(*) AS cases
    FROM days e WHERE e.sued GROUP BY e.days
)
SELECT e.days, any_value(e.at_risk) AS at_risk, any_value(e.cases) AS cases,
       product(1 - f.cases / f.at_risk) AS survival,
       CASE WHEN any_value(e.at_risk) > any_value(e.cases)
            THEN product(1 - f.cases / f.at_risk) * sqrt(sum(f.cases / (f.at_risk * (f.at_risk - f.cases)))) END AS std_error
FROM events e JOIN events f ON f.days <= e.days GROUP BY e.days
