-- Class rows in the LED main group (case-sensitive LIKE on the stored symbol).
SELECT * FROM classifications WHERE ipc_class_symbol LIKE 'H01L% 33/%'
