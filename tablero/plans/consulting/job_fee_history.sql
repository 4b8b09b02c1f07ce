-- Versions of each job's fee and end date, with the time each was valid.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_profesional, cod_empresa, inicio_asesoria, registrado_en
        ORDER BY honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS place
    FROM asesoria
), compared AS (
    SELECT *,
        lag(registrado_en) OVER job AS load_before,
        lag(honorario) OVER job AS fee_before,
        lag(fin_asesoria) OVER job AS end_before
    FROM ranked WHERE place = 1
    WINDOW job AS (PARTITION BY id_profesional, cod_empresa, inicio_asesoria ORDER BY registrado_en)
)
SELECT id_profesional, cod_empresa, inicio_asesoria, registrado_en AS desde,
    lead(registrado_en) OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria ORDER BY registrado_en) AS hasta,
    honorario, fin_asesoria
FROM compared
WHERE load_before IS NULL OR honorario IS DISTINCT FROM fee_before OR fin_asesoria IS DISTINCT FROM end_before
