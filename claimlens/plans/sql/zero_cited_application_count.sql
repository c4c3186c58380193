-- How often the stored cited application id is 0.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE cited_appln_id = 0) AS zero_cited_appln,
       count(*) FILTER (WHERE cited_pat_publn_id = 0) AS npl_rows
FROM citations
