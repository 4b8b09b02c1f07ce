-- Invoices of 2025 with Spanish date, padded customer id, peso amounts, band and payment label.
SELECT numfactura, strftime(fecha, '%d') || ' de ' || ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(fecha)] AS fecha_emision,
       CAST(year(fecha) AS INT) AS anio, lpad(rutcliente, 10, '0') AS rut_cliente,
       CASE WHEN neto < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(neto)), ',', '.') AS neto_txt, CASE WHEN iva < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(iva)), ',', '.') AS iva_txt, CASE WHEN total < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(total)), ',', '.') AS total_txt,
       CASE WHEN total BETWEEN 0 AND 50000 THEN 'Bajo' WHEN total BETWEEN 50001 AND 100000 THEN 'Medio' ELSE 'Alto' END AS categoria,
       CASE codpago WHEN 1 THEN 'EFECTIVO' WHEN 2 THEN 'TARJETA DEBITO' WHEN 3 THEN 'TARJETA CREDITO' ELSE 'CHEQUE' END AS forma_pago,
       CAST(row_number() OVER (ORDER BY fecha DESC, neto DESC, numfactura) AS INT) AS orden
FROM factura WHERE fecha >= DATE '2025-01-01' AND fecha < DATE '2026-01-01'
