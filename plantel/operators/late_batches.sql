-- Batches that arrived after batches with a higher number.
WITH l AS (SELECT lote, min(recibido) AS llegada FROM futbolistas GROUP BY lote)
SELECT a.lote, a.llegada, count(*) AS adelantados
FROM l a JOIN l b ON b.lote > a.lote AND b.llegada < a.llegada
GROUP BY a.lote, a.llegada
