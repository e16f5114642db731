-- Positions and feet that are not accepted values.
SELECT seq, 'posicion' AS columna, posicion AS valor FROM futbolistas f
WHERE posicion IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posiciones q WHERE q.posicion = f.posicion)
UNION ALL
SELECT seq, 'pie', pie FROM futbolistas WHERE pie IS NOT NULL AND pie NOT IN ('derecho', 'izquierdo', 'ambidiestro')
