-- Workers per branch (null branch included), split at 40 years of age at 2026-06-30.
SELECT w.id_sucursal, trim(s.descripcion) AS sucursal, count(*) AS total_empleados,
       count(CASE WHEN CAST(trunc(((year(DATE '2026-06-30') - year(w.fecnac)) * 12 + (month(DATE '2026-06-30') - month(w.fecnac)) + CASE WHEN day(w.fecnac) = 30 OR w.fecnac = last_day(w.fecnac) THEN 0 ELSE (30 - day(w.fecnac)) / 31.0 END) / 12) AS INT) <= 40 THEN 1 END) AS hasta_40,
       count(CASE WHEN CAST(trunc(((year(DATE '2026-06-30') - year(w.fecnac)) * 12 + (month(DATE '2026-06-30') - month(w.fecnac)) + CASE WHEN day(w.fecnac) = 30 OR w.fecnac = last_day(w.fecnac) THEN 0 ELSE (30 - day(w.fecnac)) / 31.0 END) / 12) AS INT) > 40 THEN 1 END) AS mayor_40
FROM trabajador w
LEFT JOIN referencia s ON s.dominio = 'sucursal' AND s.codigo = w.id_sucursal
GROUP BY 1, 2
