-- Per consultant and year of job end: jobs, companies, fee total, mean, min and max (two decimals).
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
)
SELECT id_profesional, CAST(year(fin_asesoria) AS INT) AS anio, count(*) AS nro_asesorias,
       count(DISTINCT cod_empresa) AS nro_empresas,
       CAST(sum(honorario) AS DECIMAL(38,2)) AS monto_total,
       CAST(CASE WHEN count(honorario) > 0 THEN sign(CAST(sum(honorario) AS DOUBLE)) * floor(abs(CAST(sum(honorario) AS DOUBLE)) * 100 / count(honorario) + 0.5) / 100 END AS DECIMAL(38,2)) AS promedio,
       CAST(min(honorario) AS DECIMAL(38,2)) AS minimo, CAST(max(honorario) AS DECIMAL(38,2)) AS maximo
FROM jobs WHERE fin_asesoria IS NOT NULL
GROUP BY 1, 2
