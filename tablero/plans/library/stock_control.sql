-- Per book: copies paired with June 2024 loans of staff 150, 180, 190; availability and flag.
WITH d AS (SELECT DISTINCT * FROM prestamo),
k AS (SELECT * FROM d WHERE empleadoid IN (150, 180, 190) AND fecha_inicio >= DATE '2024-06-01' AND fecha_inicio < DATE '2024-07-01'),
p AS (SELECT e.libroid, e.ejemplarid, e.nombre_libro, k.prestamoid AS loan
      FROM ejemplar e LEFT JOIN k ON k.libroid = e.libroid AND k.ejemplarid = e.ejemplarid),
b AS (SELECT libroid, min(nombre_libro) AS nombre_libro, count(*) AS total,
             count(DISTINCT CASE WHEN loan IS NOT NULL THEN ejemplarid END) AS lent
      FROM p GROUP BY libroid)
SELECT CAST(row_number() OVER (ORDER BY libroid) AS BIGINT) AS id_control, libroid, nombre_libro,
       CAST(total AS BIGINT) AS total_ejemplares, CAST(lent AS BIGINT) AS en_prestamo, CAST(total - lent AS BIGINT) AS disponibles,
       CAST(floor(100.0 * lent / total + 0.5) AS BIGINT) AS porcentaje,
       CASE WHEN total - lent > 2 THEN 'S' ELSE 'N' END AS stock_critico
FROM b
