-- Every broken record rule, one row per player row and rule.
WITH p AS (
  SELECT f.*,
         EXISTS (SELECT 1 FROM posiciones q WHERE q.posicion = f.posicion) AS pos_ok,
         f.nombre IS NOT NULL AND f.seq > min(f.seq) OVER (PARTITION BY f.nombre) AS rep
  FROM futbolistas f
)
SELECT seq, 'nombre_nulo' AS regla, 'nombre' AS columna FROM p WHERE nombre IS NULL
UNION ALL SELECT seq, 'nombre_repetido', 'nombre' FROM p WHERE rep
UNION ALL SELECT seq, 'posicion_invalida', 'posicion' FROM p WHERE NOT pos_ok
UNION ALL SELECT seq, 'edad_invalida', 'edad' FROM p WHERE edad IS NULL OR edad NOT BETWEEN 1 AND 99
UNION ALL SELECT seq, 'altura_invalida', 'altura' FROM p WHERE altura IS NOT NULL AND NOT (altura > 0 AND altura < 3)
UNION ALL SELECT seq, 'pie_invalido', 'pie' FROM p WHERE pie IS NOT NULL AND pie NOT IN ('derecho', 'izquierdo', 'ambidiestro')
UNION ALL SELECT seq, 'valor_invalido', 'valor_mercado' FROM p WHERE valor_mercado < 0
