-- Pay statement per consultant and salary band containing the salary.
WITH b AS (SELECT codigo, porcentaje, limite_inferior AS lo, limite_superior AS hi FROM referencia WHERE dominio = 'tramo_sueldo'),
x AS (
    SELECT p.*, trim(pr.descripcion) AS profesion, trim(i.descripcion) AS isapre, b.porcentaje AS pct,
           CAST(coalesce(p.comision, 0) AS DECIMAL(4,3)) AS tasa,
           CASE p.cod_tpcontrato WHEN 1 THEN 150000 WHEN 2 THEN 120000 WHEN 3 THEN 60000 WHEN 4 THEN 50000 ELSE 0 END AS bono
    FROM profesional p
    JOIN referencia pr ON pr.dominio = 'profesion' AND pr.codigo = p.cod_profesion
    JOIN referencia i ON i.dominio = 'isapre' AND i.codigo = p.cod_isapre
    JOIN b ON p.sueldo BETWEEN b.lo AND b.hi
)
SELECT id_profesional, CAST(numrun_prof AS VARCHAR) || '-' || upper(dvrun_prof) AS rut,
       array_to_string(list_transform(regexp_extract_all(lower(concat_ws(' ', nullif(trim(nombre), ''), nullif(trim(appaterno), ''), nullif(trim(apmaterno), ''))), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS nombre, profesion, isapre, sueldo, tasa AS tasa_comision,
       CAST(round(sueldo * tasa) AS BIGINT) AS valor_comision,
       CAST(round(sueldo * pct * 0.01) AS BIGINT) AS monto_honorario,
       CAST(bono AS BIGINT) AS bono_movilizacion,
       CAST(round(sueldo + sueldo * tasa + sueldo * pct * 0.01 + bono) AS BIGINT) AS total_pagar
FROM x
