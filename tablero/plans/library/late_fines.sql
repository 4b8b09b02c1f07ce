-- Loans due in 2024 and returned late: days late, 3% daily fine and the fine after the rebate.
WITH d AS (SELECT DISTINCT * FROM prestamo),
price AS (SELECT libroid, max(precio) AS precio FROM ejemplar GROUP BY libroid),
x AS (
    SELECT d.prestamoid, d.alumnoid, trim(c.descripcion) AS carrera, d.libroid, pr.precio, d.fecha_termino, d.fecha_entrega,
           CAST(date_diff('day', d.fecha_termino, d.fecha_entrega) AS INT) AS dias_atraso,
           CAST(coalesce(c.porcentaje, 0) AS DECIMAL(5,2)) AS rebaja
    FROM d JOIN price pr ON pr.libroid = d.libroid
    JOIN referencia c ON c.dominio = 'carrera' AND c.codigo = d.carreraid
    WHERE d.fecha_entrega IS NOT NULL AND d.fecha_entrega > d.fecha_termino
      AND d.fecha_termino >= DATE '2024-01-01' AND d.fecha_termino < DATE '2025-01-01'
)
SELECT prestamoid, alumnoid, carrera, libroid, precio, fecha_termino, fecha_entrega, dias_atraso,
       CAST(round(precio * 0.03 * dias_atraso) AS BIGINT) AS multa, rebaja,
       CAST(round(precio * 0.03 * dias_atraso * (1 - rebaja * 0.01)) AS BIGINT) AS multa_rebajada,
       CAST(row_number() OVER (ORDER BY fecha_entrega DESC, prestamoid) AS INT) AS orden
FROM x
