-- Null counts of required columns.
SELECT 'asesoria' AS tabla, 'honorario' AS columna, count(*) AS filas_nulas FROM asesoria WHERE honorario IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'asesoria' AS tabla, 'fin_asesoria' AS columna, count(*) AS filas_nulas FROM asesoria WHERE fin_asesoria IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'empresa' AS tabla, 'cod_comuna' AS columna, count(*) AS filas_nulas FROM empresa WHERE cod_comuna IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'empresa' AS tabla, 'cod_sector' AS columna, count(*) AS filas_nulas FROM empresa WHERE cod_sector IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'profesional' AS tabla, 'apmaterno' AS columna, count(*) AS filas_nulas FROM profesional WHERE apmaterno IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'fecing' AS columna, count(*) AS filas_nulas FROM trabajador WHERE fecing IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'sueldo_base' AS columna, count(*) AS filas_nulas FROM trabajador WHERE sueldo_base IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'id_escolaridad_t' AS columna, count(*) AS filas_nulas FROM trabajador WHERE id_escolaridad_t IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'cod_afp' AS columna, count(*) AS filas_nulas FROM trabajador WHERE cod_afp IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'cod_isapre' AS columna, count(*) AS filas_nulas FROM trabajador WHERE cod_isapre IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'direccion' AS columna, count(*) AS filas_nulas FROM cliente WHERE direccion IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'fecha_nacimiento' AS columna, count(*) AS filas_nulas FROM cliente WHERE fecha_nacimiento IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'fecha_inscripcion' AS columna, count(*) AS filas_nulas FROM cliente WHERE fecha_inscripcion IS NULL HAVING count(*) > 0
