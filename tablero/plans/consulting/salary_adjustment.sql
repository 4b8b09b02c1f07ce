-- Salaries raised 10% (March 2025 fees below 1,000,000) or 15%; consultants without March jobs unchanged.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
),
t AS (SELECT id_profesional, sum(coalesce(honorario, 0)) AS fees FROM jobs
      WHERE fin_asesoria >= DATE '2025-03-01' AND fin_asesoria < DATE '2025-04-01' GROUP BY id_profesional)
SELECT p.id_profesional, p.sueldo AS sueldo_anterior, CAST(CASE WHEN t.fees IS NULL THEN p.sueldo WHEN t.fees < 1000000 THEN round(p.sueldo * 1.10) ELSE round(p.sueldo * 1.15) END AS BIGINT) AS sueldo_nuevo
FROM profesional p LEFT JOIN t ON t.id_profesional = p.id_profesional
