-- Distinct loans per staff member and month: loans, distinct copies, late and unreturned.
WITH d AS (SELECT DISTINCT * FROM prestamo)
SELECT empleadoid, CAST(date_trunc('month', fecha_inicio) AS DATE) AS mes, count(*) AS prestamos,
       count(DISTINCT (libroid, ejemplarid)) AS ejemplares,
       count(CASE WHEN fecha_entrega > fecha_termino THEN 1 END) AS atrasados,
       count(CASE WHEN fecha_entrega IS NULL THEN 1 END) AS sin_devolver
FROM d GROUP BY 1, 2
