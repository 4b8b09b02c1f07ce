-- Salaried accountants and sellers who signed up after the rounded mean sign-up year.
WITH a AS (SELECT floor(avg(year(fecha_inscripcion)) + 0.5) AS y FROM cliente)
SELECT c.numrut, CASE WHEN c.numrut < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(c.numrut)), ',', '.') || '-' || c.dvrut AS rut,
       array_to_string(list_transform(regexp_extract_all(lower(concat_ws(' ', c.pnombre, c.snombre, c.appaterno, c.apmaterno)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS nombre,
       upper(p.descripcion) AS profesion, strftime(c.fecha_inscripcion, '%d-%m-%Y') AS fecha_inscripcion_txt, c.direccion
FROM cliente c
JOIN referencia p ON p.dominio = 'profesion_oficio' AND p.codigo = c.cod_prof_ofic AND upper(trim(p.descripcion)) IN ('CONTADOR', 'VENDEDOR')
WHERE c.cod_tipo_cliente IN (SELECT codigo FROM referencia WHERE dominio = 'tipo_cliente' AND upper(trim(descripcion)) = 'TRABAJADORES DEPENDIENTES')
  AND year(c.fecha_inscripcion) > (SELECT y FROM a)
