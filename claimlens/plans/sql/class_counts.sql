-- Class rows per application having an LED class.
WITH app_classes AS (
    SELECT * FROM classifications
    WHERE appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
),
ipc_counts AS (
    SELECT appln_id, count(ipc_class_symbol) AS ipc FROM app_classes GROUP BY appln_id
)
SELECT * FROM ipc_counts
