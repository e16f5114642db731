-- Missing required values in player rows and held-number rows.
SELECT 'futbolistas' AS tabla, seq, CAST(NULL AS VARCHAR) AS jugador, 'nombre' AS columna FROM futbolistas WHERE nombre IS NULL
UNION ALL SELECT 'futbolistas', seq, NULL, 'posicion' FROM futbolistas WHERE posicion IS NULL
UNION ALL SELECT 'futbolistas', seq, NULL, 'edad' FROM futbolistas WHERE edad IS NULL
UNION ALL SELECT 'dorsales', CAST(NULL AS BIGINT), jugador, 'jugador' FROM dorsales WHERE jugador IS NULL
UNION ALL SELECT 'dorsales', NULL, jugador, 'dorsal' FROM dorsales WHERE dorsal IS NULL
