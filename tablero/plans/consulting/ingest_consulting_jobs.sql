-- One row per job key (latest load wins), keeping winners with a valid fee, dates and known parents.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
),
t AS (
    SELECT j.*,
           CASE WHEN j.honorario IS NULL OR j.honorario < 0 OR j.fin_asesoria < j.inicio_asesoria
                  OR j.id_profesional NOT IN (SELECT id_profesional FROM profesional)
                  OR j.cod_empresa NOT IN (SELECT cod_empresa FROM empresa) THEN 1 ELSE 0 END AS bad
    FROM jobs j
)
SELECT id_profesional, cod_empresa, honorario, inicio_asesoria, fin_asesoria, registrado_en FROM t WHERE bad = 0
