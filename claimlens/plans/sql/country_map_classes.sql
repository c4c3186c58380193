-- Round-number map classes of applicant-country frequencies.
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
links AS (
    SELECT * FROM person_links WHERE pat_publn_id IN (SELECT pat_publn_id FROM cohort)
),
countries AS (
    SELECT DISTINCT l.pat_publn_id, p.person_ctry_code
    FROM links l JOIN persons p ON p.person_id = l.person_id
    WHERE l.applt_seq_nr <> 0
),
freq AS (
    SELECT person_ctry_code, count(*) AS freq FROM countries
    WHERE person_ctry_code IS NOT NULL GROUP BY person_ctry_code
), known AS (
    SELECT * FROM freq WHERE person_ctry_code IN (SELECT iso2 FROM country_continent)
), ext AS (
    SELECT CAST(min(freq) AS DOUBLE) AS lo, CAST(max(freq) AS DOUBLE) AS hi FROM known
), cell AS (
    SELECT lo, hi, (hi - lo) / 7 AS c, CASE WHEN hi > lo THEN power(10, floor(log10((hi - lo) / 7))) END AS base FROM ext
), step AS (
    SELECT lo, hi, base * CASE WHEN c / base <= 1.4 THEN 1 WHEN c / base <= 2.8 THEN 2
                                  WHEN c / base <= 7 THEN 5 ELSE 10 END AS step FROM cell
), brk AS (
    SELECT lo, hi, step, floor(lo / step) * step AS start FROM step
)
SELECT k.person_ctry_code, k.freq,
       CASE WHEN b.hi = b.lo THEN b.lo
            WHEN k.freq <= b.start THEN b.start
            ELSE (ceil(k.freq / b.step) - 1) * b.step END AS class_lower,
       CASE WHEN b.hi = b.lo THEN b.lo
            WHEN k.freq <= b.start THEN b.start + b.step
            ELSE ceil(k.freq / b.step) * b.step END AS class_upper
FROM known k, brk b
