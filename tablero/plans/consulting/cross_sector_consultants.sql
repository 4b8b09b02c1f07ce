-- Consultants with jobs at banking (3) and retail (4) companies; finished jobs by 2026-06-30 counted.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
),
js AS (SELECT j.*, e.cod_sector FROM jobs j JOIN empresa e ON e.cod_empresa = j.cod_empresa),
per AS (
    SELECT id_profesional,
           max(CASE WHEN cod_sector = 3 THEN 1 ELSE 0 END) AS has3,
           max(CASE WHEN cod_sector = 4 THEN 1 ELSE 0 END) AS has4,
           count(CASE WHEN fin_asesoria <= DATE '2026-06-30' AND cod_sector IS NOT NULL THEN 1 END) AS known_fin,
           count(CASE WHEN fin_asesoria <= DATE '2026-06-30' AND cod_sector = 3 THEN 1 END) AS n3,
           coalesce(sum(CASE WHEN fin_asesoria <= DATE '2026-06-30' AND cod_sector = 3 THEN coalesce(honorario, 0) END), 0) AS m3,
           count(CASE WHEN fin_asesoria <= DATE '2026-06-30' AND cod_sector = 4 THEN 1 END) AS n4,
           coalesce(sum(CASE WHEN fin_asesoria <= DATE '2026-06-30' AND cod_sector = 4 THEN coalesce(honorario, 0) END), 0) AS m4
    FROM js GROUP BY id_profesional
)
SELECT per.id_profesional, array_to_string(list_transform(regexp_extract_all(lower(concat_ws(' ', nullif(trim(p.appaterno), ''), nullif(trim(p.apmaterno), ''), nullif(trim(p.nombre), ''))), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS nombre,
       CAST(n3 AS BIGINT) AS nro_banca, CAST(round(m3) AS BIGINT) AS monto_banca,
       CAST(n4 AS BIGINT) AS nro_retail, CAST(round(m4) AS BIGINT) AS monto_retail,
       CAST(n3 + n4 AS BIGINT) AS total_asesorias, CAST(round(m3 + m4) AS BIGINT) AS total_honorarios
FROM per JOIN profesional p ON p.id_profesional = per.id_profesional
WHERE has3 = 1 AND has4 = 1 AND known_fin > 0
