-- Companies with jobs ended in 2025: yearly tier (n / 12 rounded), tax refund and promotion.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
),
n AS (SELECT cod_empresa, count(*) AS n FROM jobs
      WHERE fin_asesoria >= DATE '2025-01-01' AND fin_asesoria < DATE '2026-01-01' GROUP BY cod_empresa),
x AS (SELECT e.*, n.n, CAST(floor(n.n / 12.0 + 0.5) AS BIGINT) AS m FROM empresa e JOIN n ON n.cod_empresa = e.cod_empresa)
SELECT cod_empresa, CASE WHEN rut_empresa < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(rut_empresa)), ',', '.') || '-' || dv_empresa AS rut, upper(nombre_empresa) AS nombre,
       iva_declarado AS iva, CAST(trunc(((year(DATE '2026-06-30') - year(fecha_iniciacion_actividades)) * 12 + (month(DATE '2026-06-30') - month(fecha_iniciacion_actividades)) + CASE WHEN day(fecha_iniciacion_actividades) = 30 OR fecha_iniciacion_actividades = last_day(fecha_iniciacion_actividades) THEN 0 ELSE (30 - day(fecha_iniciacion_actividades)) / 31.0 END) / 12) AS INT) AS anios,
       CAST(n AS BIGINT) AS n_asesorias, m AS asesorias_anuales,
       CAST(round(iva_declarado * m * 0.01) AS BIGINT) AS devolucion_iva,
       CASE WHEN m > 5 THEN 'CLIENTE PREMIUM' WHEN m >= 3 THEN 'CLIENTE' ELSE 'CLIENTE POCO CONCURRIDO' END AS tipo_cliente,
       CASE WHEN m > 5 AND n >= 7 THEN '1 ASESORIA GRATIS' WHEN m > 5 THEN '1 ASESORIA 40% DE DESCUENTO'
            WHEN m >= 3 AND n = 5 THEN '1 ASESORIA 30% DE DESCUENTO' WHEN m >= 3 THEN '1 ASESORIA 20% DE DESCUENTO'
            ELSE 'CAPTAR CLIENTE' END AS promocion
FROM x
