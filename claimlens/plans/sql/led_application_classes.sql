-- All class rows of applications having an LED class.
WITH app_classes AS (
    SELECT * FROM classifications
    WHERE appln_id IN (SELECT appln_id FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%')
)
SELECT * FROM app_classes
