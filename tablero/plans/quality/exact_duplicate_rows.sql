-- Rows, distinct rows and exact repeats per table.
SELECT 'referencia' AS tabla, (SELECT count(*) FROM referencia) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM referencia)) AS distintas, (SELECT count(*) FROM referencia) - (SELECT count(*) FROM (SELECT DISTINCT * FROM referencia)) AS repetidas
UNION ALL
SELECT 'empresa' AS tabla, (SELECT count(*) FROM empresa) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM empresa)) AS distintas, (SELECT count(*) FROM empresa) - (SELECT count(*) FROM (SELECT DISTINCT * FROM empresa)) AS repetidas
UNION ALL
SELECT 'profesional' AS tabla, (SELECT count(*) FROM profesional) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM profesional)) AS distintas, (SELECT count(*) FROM profesional) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profesional)) AS repetidas
UNION ALL
SELECT 'asesoria' AS tabla, (SELECT count(*) FROM asesoria) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM asesoria)) AS distintas, (SELECT count(*) FROM asesoria) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asesoria)) AS repetidas
UNION ALL
SELECT 'trabajador' AS tabla, (SELECT count(*) FROM trabajador) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM trabajador)) AS distintas, (SELECT count(*) FROM trabajador) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trabajador)) AS repetidas
UNION ALL
SELECT 'tickets_concierto' AS tabla, (SELECT count(*) FROM tickets_concierto) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets_concierto)) AS distintas, (SELECT count(*) FROM tickets_concierto) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets_concierto)) AS repetidas
UNION ALL
SELECT 'est_civil' AS tabla, (SELECT count(*) FROM est_civil) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM est_civil)) AS distintas, (SELECT count(*) FROM est_civil) - (SELECT count(*) FROM (SELECT DISTINCT * FROM est_civil)) AS repetidas
UNION ALL
SELECT 'asignacion_familiar' AS tabla, (SELECT count(*) FROM asignacion_familiar) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM asignacion_familiar)) AS distintas, (SELECT count(*) FROM asignacion_familiar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asignacion_familiar)) AS repetidas
UNION ALL
SELECT 'cliente' AS tabla, (SELECT count(*) FROM cliente) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM cliente)) AS distintas, (SELECT count(*) FROM cliente) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cliente)) AS repetidas
UNION ALL
SELECT 'factura' AS tabla, (SELECT count(*) FROM factura) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM factura)) AS distintas, (SELECT count(*) FROM factura) - (SELECT count(*) FROM (SELECT DISTINCT * FROM factura)) AS repetidas
UNION ALL
SELECT 'ejemplar' AS tabla, (SELECT count(*) FROM ejemplar) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM ejemplar)) AS distintas, (SELECT count(*) FROM ejemplar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ejemplar)) AS repetidas
UNION ALL
SELECT 'prestamo' AS tabla, (SELECT count(*) FROM prestamo) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM prestamo)) AS distintas, (SELECT count(*) FROM prestamo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prestamo)) AS repetidas
