-- Per consultant, jobs ended in April 2025: count and rounded sum, mean, min and max of fees.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
),
k AS (SELECT * FROM jobs WHERE fin_asesoria >= DATE '2025-04-01' AND fin_asesoria < DATE '2025-05-01'),
s AS (SELECT id_profesional, count(*) AS n, sum(honorario) AS total, count(honorario) AS nf,
             min(honorario) AS mn, max(honorario) AS mx FROM k GROUP BY id_profesional)
SELECT s.id_profesional, array_to_string(list_transform(regexp_extract_all(lower(concat_ws(' ', nullif(trim(p.appaterno), ''), nullif(trim(p.apmaterno), ''), nullif(trim(p.nombre), ''))), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS nombre, trim(pr.descripcion) AS profesion, trim(co.descripcion) AS comuna,
       CAST(s.n AS BIGINT) AS nro_asesorias, CAST(round(s.total) AS BIGINT) AS monto_total,
       CASE WHEN s.nf > 0 THEN CAST(sign(CAST(s.total AS DOUBLE)) * floor(abs(CAST(s.total AS DOUBLE)) / (s.nf) + 0.5) AS BIGINT) END AS promedio,
       CAST(round(s.mn) AS BIGINT) AS minimo, CAST(round(s.mx) AS BIGINT) AS maximo
FROM s JOIN profesional p ON p.id_profesional = s.id_profesional
JOIN referencia pr ON pr.dominio = 'profesion' AND pr.codigo = p.cod_profesion
LEFT JOIN referencia co ON co.dominio = 'comuna' AND co.codigo = p.cod_comuna
