-- The ticket-bonus rows with peso-formatted money columns, ordered by amount desc, worker, key.
WITH t AS (SELECT DISTINCT nro_ticket, numrut_t, monto_ticket FROM (SELECT DISTINCT * FROM tickets_concierto)),
w AS (
    SELECT w.numrut, w.sueldo_base, CAST(trunc(((year(DATE '2026-06-30') - year(w.fecing)) * 12 + (month(DATE '2026-06-30') - month(w.fecing)) + CASE WHEN day(w.fecing) = 30 OR w.fecing = last_day(w.fecing) THEN 0 ELSE (30 - day(w.fecing)) / 31.0 END) / 12) AS INT) AS antiguedad FROM trabajador w
    WHERE w.cod_isapre IN (SELECT codigo FROM referencia WHERE dominio = 'isapre' AND porcentaje > 4)
      AND CAST(trunc(((year(DATE '2026-06-30') - year(w.fecnac)) * 12 + (month(DATE '2026-06-30') - month(w.fecnac)) + CASE WHEN day(w.fecnac) = 30 OR w.fecnac = last_day(w.fecnac) THEN 0 ELSE (30 - day(w.fecnac)) / 31.0 END) / 12) AS INT) < 50
),
r AS (SELECT w.numrut, w.sueldo_base, w.antiguedad, t.nro_ticket, coalesce(t.monto_ticket, 0) AS monto
      FROM w LEFT JOIN t ON t.numrut_t = w.numrut),
b AS (SELECT codigo, porcentaje, limite_inferior AS lo, limite_superior AS hi FROM referencia WHERE dominio = 'tramo_antiguedad'),
x AS (SELECT r.*, coalesce(b.porcentaje, 0) AS rate, b.codigo AS band FROM r LEFT JOIN b ON r.antiguedad BETWEEN b.lo AND b.hi),
y AS (
    SELECT CAST(100 + 10 * (row_number() OVER (ORDER BY numrut, nro_ticket NULLS FIRST, rate, band NULLS FIRST) - 1) AS BIGINT) AS num,
           numrut, coalesce(CAST(nro_ticket AS VARCHAR), 'No hay info') AS num_ticket, sueldo_base, CAST(monto AS BIGINT) AS monto,
           CAST(CASE WHEN monto <= 50000 THEN 0 WHEN monto <= 100000 THEN round(monto * 0.05) ELSE round(monto * 0.07) END AS BIGINT) AS bonif,
           CAST(round(sueldo_base * (1 + rate * 0.01)) AS BIGINT) AS sim_antiguedad
    FROM x
)
SELECT num, numrut, monto,
       CASE WHEN sueldo_base < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(sueldo_base)), ',', '.') AS sueldo_base_txt,
       CASE WHEN monto < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(monto)), ',', '.') AS monto_txt,
       CASE WHEN bonif < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(bonif)), ',', '.') AS bonif_txt,
       CASE WHEN (sueldo_base + bonif) < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs((sueldo_base + bonif))), ',', '.') AS sim_ticket_txt,
       CASE WHEN sim_antiguedad < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(sim_antiguedad)), ',', '.') AS sim_antiguedad_txt,
       CAST(row_number() OVER (ORDER BY monto DESC, numrut, num) AS INT) AS orden
FROM y
