-- People of the lowest-numbered linked publication.
SELECT l.person_id, l.applt_seq_nr, l.invt_seq_nr, p.person_name, p.person_ctry_code
FROM person_links l JOIN persons p ON p.person_id = l.person_id
WHERE l.pat_publn_id = (SELECT min(pat_publn_id) FROM person_links)
