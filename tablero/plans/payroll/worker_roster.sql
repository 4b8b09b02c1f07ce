-- Workers earning 650,000 to 3,000,000 with type and city, numbered by city (missing last), salary, id.
WITH r AS (
    SELECT w.numrut, upper(concat_ws(' ', nullif(trim(w.nombre), ''), nullif(trim(w.appaterno), ''), nullif(trim(w.apmaterno), ''))) AS nombre,
           upper(trim(t.descripcion)) AS tipo,
           coalesce(upper(trim(c.descripcion)), 'SIN CIUDAD') AS ciudad,
           w.sueldo_base
    FROM trabajador w
    LEFT JOIN referencia t ON t.dominio = 'tipo_trabajador' AND t.codigo = w.id_categoria_t
    LEFT JOIN referencia c ON c.dominio = 'ciudad' AND c.codigo = w.id_ciudad
    WHERE w.sueldo_base BETWEEN 650000 AND 3000000
)
SELECT numrut, nombre, tipo, ciudad, sueldo_base,
       CAST(row_number() OVER (ORDER BY CASE WHEN ciudad = 'SIN CIUDAD' THEN 'ZZZZ' ELSE ciudad END DESC,
                                        sueldo_base, numrut) AS INT) AS orden
FROM r
