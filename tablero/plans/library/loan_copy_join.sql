-- Distinct loans joined to their copy.
WITH d AS (SELECT DISTINCT * FROM prestamo)
SELECT d.prestamoid, d.libroid, d.ejemplarid, e.nombre_libro, e.precio, d.empleadoid, d.fecha_inicio, d.fecha_termino, d.fecha_entrega
FROM d JOIN ejemplar e ON e.libroid = d.libroid AND e.ejemplarid = d.ejemplarid
