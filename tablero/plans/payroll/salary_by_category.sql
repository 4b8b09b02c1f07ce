-- Head count and rounded mean salary per worker type and branch, mean above 500,000.
SELECT w.id_categoria_t, w.id_sucursal, trim(c.descripcion) AS categoria, trim(s.descripcion) AS sucursal,
       count(*) AS empleados,
       CAST((2 * sum(w.sueldo_base) + count(*)) // (2 * count(*)) AS BIGINT) AS sueldo_promedio
FROM trabajador w
JOIN referencia c ON c.dominio = 'tipo_trabajador' AND c.codigo = w.id_categoria_t
JOIN referencia s ON s.dominio = 'sucursal' AND s.codigo = w.id_sucursal
GROUP BY 1, 2, 3, 4
HAVING sum(w.sueldo_base) > 500000 * count(*)
