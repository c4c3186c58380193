-- Code ids listed more than once.
SELECT lec_id, count(*) AS rows FROM legal_codes
WHERE lec_id IS NOT NULL GROUP BY lec_id HAVING count(*) > 1
