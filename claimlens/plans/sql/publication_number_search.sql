-- Publications whose number contains 5578839.
SELECT * FROM publications WHERE contains(publn_nr, '5578839')
