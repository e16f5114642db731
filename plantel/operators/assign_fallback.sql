-- Fallback number of rows whose pool is used up: 12 + o up to 99.
WITH p AS (
  SELECT f.seq, f.nombre, f.equipo, coalesce(q.preferidos, []::INT[]) AS pref
  FROM futbolistas f LEFT JOIN posiciones q ON lower(q.posicion) = lower(trim(f.posicion, ' '))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY equipo, pref ORDER BY seq) AS rk FROM p WHERE equipo IS NOT NULL
), o AS (
  SELECT *, CASE WHEN rk <= len(pref) THEN pref[rk] END AS dp FROM r
), n AS (
  SELECT *, sum(CASE WHEN dp IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY equipo ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ov FROM o
)
SELECT seq, equipo, CAST(CASE WHEN ov <= 87 THEN 12 + ov END AS INT) AS dorsal FROM n WHERE dp IS NULL
UNION ALL
SELECT seq, equipo, 13 FROM p WHERE equipo IS NULL AND pref[1] IS NULL
