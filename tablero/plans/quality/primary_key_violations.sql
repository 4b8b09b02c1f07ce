-- Duplicate or null primary key values in every table.
SELECT 'referencia' AS tabla, concat_ws('|', coalesce(CAST(dominio AS VARCHAR), 'NULL'), coalesce(CAST(codigo AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM referencia GROUP BY dominio, codigo HAVING count(*) > 1 OR bool_or(dominio IS NULL OR codigo IS NULL)
UNION ALL
SELECT 'empresa' AS tabla, concat_ws('|', coalesce(CAST(cod_empresa AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM empresa GROUP BY cod_empresa HAVING count(*) > 1 OR bool_or(cod_empresa IS NULL)
UNION ALL
SELECT 'profesional' AS tabla, concat_ws('|', coalesce(CAST(id_profesional AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM profesional GROUP BY id_profesional HAVING count(*) > 1 OR bool_or(id_profesional IS NULL)
UNION ALL
SELECT 'asesoria' AS tabla, concat_ws('|', coalesce(CAST(id_profesional AS VARCHAR), 'NULL'), coalesce(CAST(cod_empresa AS VARCHAR), 'NULL'), coalesce(CAST(inicio_asesoria AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM asesoria GROUP BY id_profesional, cod_empresa, inicio_asesoria HAVING count(*) > 1 OR bool_or(id_profesional IS NULL OR cod_empresa IS NULL OR inicio_asesoria IS NULL)
UNION ALL
SELECT 'trabajador' AS tabla, concat_ws('|', coalesce(CAST(numrut AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM trabajador GROUP BY numrut HAVING count(*) > 1 OR bool_or(numrut IS NULL)
UNION ALL
SELECT 'tickets_concierto' AS tabla, concat_ws('|', coalesce(CAST(nro_ticket AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM tickets_concierto GROUP BY nro_ticket HAVING count(*) > 1 OR bool_or(nro_ticket IS NULL)
UNION ALL
SELECT 'est_civil' AS tabla, concat_ws('|', coalesce(CAST(numrut_t AS VARCHAR), 'NULL'), coalesce(CAST(id_estcivil_est AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM est_civil GROUP BY numrut_t, id_estcivil_est HAVING count(*) > 1 OR bool_or(numrut_t IS NULL OR id_estcivil_est IS NULL)
UNION ALL
SELECT 'asignacion_familiar' AS tabla, concat_ws('|', coalesce(CAST(numrut_carga AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM asignacion_familiar GROUP BY numrut_carga HAVING count(*) > 1 OR bool_or(numrut_carga IS NULL)
UNION ALL
SELECT 'cliente' AS tabla, concat_ws('|', coalesce(CAST(numrut AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM cliente GROUP BY numrut HAVING count(*) > 1 OR bool_or(numrut IS NULL)
UNION ALL
SELECT 'factura' AS tabla, concat_ws('|', coalesce(CAST(numfactura AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM factura GROUP BY numfactura HAVING count(*) > 1 OR bool_or(numfactura IS NULL)
UNION ALL
SELECT 'ejemplar' AS tabla, concat_ws('|', coalesce(CAST(libroid AS VARCHAR), 'NULL'), coalesce(CAST(ejemplarid AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM ejemplar GROUP BY libroid, ejemplarid HAVING count(*) > 1 OR bool_or(libroid IS NULL OR ejemplarid IS NULL)
UNION ALL
SELECT 'prestamo' AS tabla, concat_ws('|', coalesce(CAST(prestamoid AS VARCHAR), 'NULL')) AS clave, count(*) AS filas FROM prestamo GROUP BY prestamoid HAVING count(*) > 1 OR bool_or(prestamoid IS NULL)
