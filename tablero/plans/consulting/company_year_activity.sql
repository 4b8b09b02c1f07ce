-- Per company and year of job end: jobs, distinct consultants, fees; whether the company is known.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
)
SELECT j.cod_empresa, CAST(year(j.fin_asesoria) AS INT) AS anio,
       j.cod_empresa IN (SELECT cod_empresa FROM empresa) AS conocida,
       count(*) AS nro_asesorias, count(DISTINCT j.id_profesional) AS nro_consultores,
       CAST(coalesce(sum(j.honorario), 0) AS DECIMAL(38,2)) AS monto
FROM jobs j WHERE j.fin_asesoria IS NOT NULL
GROUP BY 1, 2
