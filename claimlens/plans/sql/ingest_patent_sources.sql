-- Row, null-key and repeated-key counts of the sources.
SELECT 'applications' AS table_name, (SELECT count(*) FROM applications) AS rows,
       (SELECT count(*) FROM applications WHERE appln_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT appln_id FROM applications WHERE appln_id IS NOT NULL GROUP BY appln_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'publications' AS table_name, (SELECT count(*) FROM publications) AS rows,
       (SELECT count(*) FROM publications WHERE pat_publn_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT pat_publn_id FROM publications WHERE pat_publn_id IS NOT NULL GROUP BY pat_publn_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'classifications' AS table_name, (SELECT count(*) FROM classifications) AS rows,
       (SELECT count(*) FROM classifications WHERE appln_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT appln_id FROM classifications WHERE appln_id IS NOT NULL GROUP BY appln_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'citations' AS table_name, (SELECT count(*) FROM citations) AS rows,
       (SELECT count(*) FROM citations WHERE pat_publn_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT pat_publn_id FROM citations WHERE pat_publn_id IS NOT NULL GROUP BY pat_publn_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'persons' AS table_name, (SELECT count(*) FROM persons) AS rows,
       (SELECT count(*) FROM persons WHERE person_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT person_id FROM persons WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'person_links' AS table_name, (SELECT count(*) FROM person_links) AS rows,
       (SELECT count(*) FROM person_links WHERE person_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT person_id FROM person_links WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'legal_events' AS table_name, (SELECT count(*) FROM legal_events) AS rows,
       (SELECT count(*) FROM legal_events WHERE appln_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT appln_id FROM legal_events WHERE appln_id IS NOT NULL GROUP BY appln_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'legal_codes' AS table_name, (SELECT count(*) FROM legal_codes) AS rows,
       (SELECT count(*) FROM legal_codes WHERE lec_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT lec_id FROM legal_codes WHERE lec_id IS NOT NULL GROUP BY lec_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'litigation' AS table_name, (SELECT count(*) FROM litigation) AS rows,
       (SELECT count(*) FROM litigation WHERE appln_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT appln_id FROM litigation WHERE appln_id IS NOT NULL GROUP BY appln_id HAVING count(*) > 1) r) AS repeated_keys
UNION ALL
SELECT 'country_continent' AS table_name, (SELECT count(*) FROM country_continent) AS rows,
       (SELECT count(*) FROM country_continent WHERE iso2 IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT iso2 FROM country_continent WHERE iso2 IS NOT NULL GROUP BY iso2 HAVING count(*) > 1) r) AS repeated_keys
