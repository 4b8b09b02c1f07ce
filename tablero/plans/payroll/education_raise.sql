-- Cashiers with one or two dependants and the raise of their education level.
WITH deps AS (SELECT numrut_t, count(*) AS n FROM asignacion_familiar GROUP BY numrut_t)
SELECT w.numrut, upper(concat_ws(' ', nullif(trim(w.nombre), ''), nullif(trim(w.appaterno), ''), nullif(trim(w.apmaterno), ''))) AS nombre, CAST(d.n AS BIGINT) AS cargas, w.sueldo_base, e.porcentaje AS pct,
       CAST(round(w.sueldo_base * e.porcentaje * 0.01) AS BIGINT) AS aumento,
       CAST(round(w.sueldo_base + w.sueldo_base * e.porcentaje * 0.01) AS BIGINT) AS sueldo_nuevo
FROM trabajador w
JOIN deps d ON d.numrut_t = w.numrut AND d.n BETWEEN 1 AND 2
JOIN referencia e ON e.dominio = 'escolaridad' AND e.codigo = w.id_escolaridad_t AND e.porcentaje IS NOT NULL
WHERE w.id_categoria_t IN (SELECT codigo FROM referencia WHERE dominio = 'tipo_trabajador' AND upper(trim(descripcion)) = 'CAJERO')
