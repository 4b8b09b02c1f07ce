-- Cards with available credit at least the largest among cards requested in 2025.
WITH m AS (SELECT max(cupo_disp_compra) AS m FROM cliente WHERE fecha_solic_tarjeta >= DATE '2025-01-01' AND fecha_solic_tarjeta < DATE '2026-01-01')
SELECT c.nro_tarjeta, c.numrut, CASE WHEN c.numrut < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(c.numrut)), ',', '.') || '-' || c.dvrut AS rut, CAST(trunc(((year(DATE '2026-06-30') - year(c.fecha_nacimiento)) * 12 + (month(DATE '2026-06-30') - month(c.fecha_nacimiento)) + CASE WHEN day(c.fecha_nacimiento) = 30 OR c.fecha_nacimiento = last_day(c.fecha_nacimiento) THEN 0 ELSE (30 - day(c.fecha_nacimiento)) / 31.0 END) / 12) AS INT) AS edad,
       c.cupo_disp_compra AS cupo, trim(t.descripcion) AS tipo_cliente
FROM cliente c LEFT JOIN referencia t ON t.dominio = 'tipo_cliente' AND t.codigo = c.cod_tipo_cliente
WHERE c.nro_tarjeta IS NOT NULL AND c.cupo_disp_compra >= (SELECT m FROM m)
