-- Per delivery batch: rows, rule-breaking rows (repeats judged inside the batch), acceptability.
WITH p AS (
  SELECT f.*,
         EXISTS (SELECT 1 FROM posiciones q WHERE q.posicion = f.posicion) AS pos_ok,
         f.nombre IS NOT NULL AND f.seq > min(f.seq) OVER (PARTITION BY f.lote, f.nombre) AS rep
  FROM futbolistas f
), b AS (
  SELECT lote,
         nombre IS NULL OR rep OR NOT pos_ok OR edad IS NULL OR edad NOT BETWEEN 1 AND 99
         OR (altura IS NOT NULL AND NOT (altura > 0 AND altura < 3))
         OR (pie IS NOT NULL AND pie NOT IN ('derecho', 'izquierdo', 'ambidiestro'))
         OR coalesce(valor_mercado < 0, false) AS mala
  FROM p
)
SELECT lote, count(*) AS filas, count(*) FILTER (WHERE mala) AS malas,
       count(*) FILTER (WHERE mala) = 0 AS aceptable
FROM b GROUP BY lote
