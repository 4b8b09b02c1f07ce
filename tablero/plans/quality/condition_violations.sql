-- Rows breaking each business rule; a null condition passes.
SELECT 'fin_despues_inicio' AS regla, 'asesoria' AS tabla, count(*) AS filas FROM asesoria WHERE NOT (fin_asesoria >= inicio_asesoria) HAVING count(*) > 0
UNION ALL
SELECT 'honorario_no_negativo' AS regla, 'asesoria' AS tabla, count(*) AS filas FROM asesoria WHERE NOT (honorario >= 0) HAVING count(*) > 0
UNION ALL
SELECT 'estado_valido' AS regla, 'cliente' AS tabla, count(*) AS filas FROM cliente WHERE NOT (estado IN ('A', 'B', 'I')) HAVING count(*) > 0
UNION ALL
SELECT 'saldo_dentro_credito' AS regla, 'cliente' AS tabla, count(*) AS filas FROM cliente WHERE NOT (saldo <= credito) HAVING count(*) > 0
UNION ALL
SELECT 'nacimiento_antes_ingreso' AS regla, 'trabajador' AS tabla, count(*) AS filas FROM trabajador WHERE NOT (fecnac < fecing) HAVING count(*) > 0
UNION ALL
SELECT 'total_cuadra' AS regla, 'factura' AS tabla, count(*) AS filas FROM factura WHERE NOT (total = neto + iva) HAVING count(*) > 0
UNION ALL
SELECT 'monto_positivo' AS regla, 'tickets_concierto' AS tabla, count(*) AS filas FROM tickets_concierto WHERE NOT (monto_ticket > 0) HAVING count(*) > 0
UNION ALL
SELECT 'devolucion_despues_inicio' AS regla, 'prestamo' AS tabla, count(*) AS filas FROM prestamo WHERE NOT (fecha_entrega >= fecha_inicio) HAVING count(*) > 0
