-- Per consultant, finished jobs (by 2026-06-30) and fee totals in each sector.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
)
SELECT j.id_profesional, CAST(count(CASE WHEN e.cod_sector = 1 THEN 1 END) AS BIGINT) AS n_s1, CAST(coalesce(round(sum(CASE WHEN e.cod_sector = 1 THEN coalesce(j.honorario, 0) END)), 0) AS BIGINT) AS monto_s1, CAST(count(CASE WHEN e.cod_sector = 2 THEN 1 END) AS BIGINT) AS n_s2, CAST(coalesce(round(sum(CASE WHEN e.cod_sector = 2 THEN coalesce(j.honorario, 0) END)), 0) AS BIGINT) AS monto_s2, CAST(count(CASE WHEN e.cod_sector = 3 THEN 1 END) AS BIGINT) AS n_s3, CAST(coalesce(round(sum(CASE WHEN e.cod_sector = 3 THEN coalesce(j.honorario, 0) END)), 0) AS BIGINT) AS monto_s3, CAST(count(CASE WHEN e.cod_sector = 4 THEN 1 END) AS BIGINT) AS n_s4, CAST(coalesce(round(sum(CASE WHEN e.cod_sector = 4 THEN coalesce(j.honorario, 0) END)), 0) AS BIGINT) AS monto_s4,
       CAST(count(CASE WHEN e.cod_sector IS NULL THEN 1 END) AS BIGINT) AS n_sin_sector,
       CAST(count(*) AS BIGINT) AS n_total
FROM jobs j LEFT JOIN empresa e ON e.cod_empresa = j.cod_empresa
WHERE j.fin_asesoria <= DATE '2026-06-30'
GROUP BY j.id_profesional
