-- The ten publications of other applications that share most prior art with each cohort patent.
WITH led_apps AS (
    SELECT * FROM applications
    WHERE ipr_type = 'PI'
      AND appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
),
cohort AS (
    SELECT * FROM publications
    WHERE publn_first_grant = 1 AND publn_auth = 'US'
      AND appln_id IN (SELECT appln_id FROM led_apps)
),
art AS (
    SELECT DISTINCT c.pat_publn_id, p.appln_id, c.cited_pat_publn_id AS art
    FROM citations c
    JOIN publications p USING (pat_publn_id)
    WHERE c.cited_pat_publn_id <> 0
),
sizes AS (SELECT pat_publn_id, count(*) AS n FROM art GROUP BY ALL),
pairs AS (
    SELECT c.pat_publn_id, b.pat_publn_id AS neighbour_id, count(*) AS shared
    FROM cohort c
    JOIN art a USING (pat_publn_id)
    JOIN art b ON b.art = a.art AND b.appln_id <> c.appln_id
    GROUP BY ALL
),
scored AS (
    SELECT p.pat_publn_id, neighbour_id, shared, shared / (s.n + t.n - shared) AS similarity
    FROM pairs p
    JOIN sizes s ON s.pat_publn_id = p.pat_publn_id
    JOIN sizes t ON t.pat_publn_id = p.neighbour_id
)
SELECT pat_publn_id,
       row_number() OVER (PARTITION BY pat_publn_id ORDER BY similarity DESC, neighbour_id) AS rank,
       neighbour_id, shared, similarity
FROM scored
QUALIFY rank <= 10
