-- Distinct LED class symbols with their row counts.
SELECT ipc_class_symbol, count(*) AS rows FROM classifications
WHERE ipc_class_symbol LIKE 'H01L% 33/%' GROUP BY ipc_class_symbol
