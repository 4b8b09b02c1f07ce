-- Unreturned loans past due at 2026-06-30, days overdue and the 3% daily fine so far.
WITH d AS (SELECT DISTINCT * FROM prestamo),
price AS (SELECT libroid, max(precio) AS precio FROM ejemplar GROUP BY libroid)
SELECT d.prestamoid, d.libroid, d.ejemplarid, d.alumnoid, d.fecha_termino,
       CAST(date_diff('day', d.fecha_termino, DATE '2026-06-30') AS INT) AS dias_atraso, pr.precio,
       CAST(round(pr.precio * 0.03 * date_diff('day', d.fecha_termino, DATE '2026-06-30')) AS BIGINT) AS multa_acumulada
FROM d LEFT JOIN price pr ON pr.libroid = d.libroid
WHERE d.fecha_entrega IS NULL AND d.fecha_inicio <= DATE '2026-06-30' AND d.fecha_termino < DATE '2026-06-30'
