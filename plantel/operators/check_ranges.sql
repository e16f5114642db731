-- Values outside their allowed ranges, as plain text.
SELECT 'futbolistas' AS tabla, seq, CAST(NULL AS VARCHAR) AS jugador, 'edad' AS columna, CAST(edad AS VARCHAR) AS valor
FROM futbolistas WHERE edad IS NOT NULL AND NOT (edad > 0 AND edad < 100)
UNION ALL SELECT 'futbolistas', seq, NULL, 'altura', CAST(altura AS VARCHAR) FROM futbolistas WHERE altura IS NOT NULL AND NOT (altura > 0 AND altura < 3)
UNION ALL SELECT 'futbolistas', seq, NULL, 'valor_mercado', CAST(valor_mercado AS VARCHAR) FROM futbolistas WHERE valor_mercado < 0
UNION ALL SELECT 'dorsales', NULL, jugador, 'dorsal', CAST(dorsal AS VARCHAR) FROM dorsales WHERE dorsal IS NOT NULL AND dorsal NOT BETWEEN 1 AND 99
