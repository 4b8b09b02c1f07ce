-- Workers with each marital-status row open at 2026-06-30, dependants and bonuses.
WITH cur AS (SELECT * FROM est_civil WHERE fecter_estcivil IS NULL OR fecter_estcivil > DATE '2026-06-30'),
deps AS (SELECT numrut_t, count(*) AS n FROM asignacion_familiar GROUP BY numrut_t)
SELECT w.numrut, s.id_estcivil_est, s.fecini_estcivil, trim(e.descripcion) AS estado,
       CAST(year(w.fecing) AS INT) AS anio_ingreso,
       CAST(trunc(((year(DATE '2026-06-30') - year(w.fecing)) * 12 + (month(DATE '2026-06-30') - month(w.fecing)) + CASE WHEN day(w.fecing) = 30 OR w.fecing = last_day(w.fecing) THEN 0 ELSE (30 - day(w.fecing)) / 31.0 END) / 12) AS INT) AS antiguedad,
       CAST(coalesce(d.n, 0) AS BIGINT) AS cargas,
       w.sueldo_base,
       CAST(CASE WHEN upper(trim(i.descripcion)) = 'FONASA' THEN round(w.sueldo_base * 0.01) ELSE 0 END AS BIGINT) AS bono_salud,
       CAST(CASE WHEN CAST(trunc(((year(DATE '2026-06-30') - year(w.fecing)) * 12 + (month(DATE '2026-06-30') - month(w.fecing)) + CASE WHEN day(w.fecing) = 30 OR w.fecing = last_day(w.fecing) THEN 0 ELSE (30 - day(w.fecing)) / 31.0 END) / 12) AS INT) <= 10 THEN round(w.sueldo_base * 0.10) ELSE round(w.sueldo_base * 0.15) END AS BIGINT) AS bono_antiguedad
FROM trabajador w
JOIN cur s ON s.numrut_t = w.numrut
LEFT JOIN referencia e ON e.dominio = 'estado_civil' AND e.codigo = s.id_estcivil_est
LEFT JOIN referencia i ON i.dominio = 'isapre' AND i.codigo = w.cod_isapre
LEFT JOIN deps d ON d.numrut_t = w.numrut
