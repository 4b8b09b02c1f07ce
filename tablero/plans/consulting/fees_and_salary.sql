-- March 2025 fees beside the current salary, for consultants with positive fees.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
),
t AS (SELECT id_profesional, sum(coalesce(honorario, 0)) AS fees FROM jobs
      WHERE fin_asesoria >= DATE '2025-03-01' AND fin_asesoria < DATE '2025-04-01' GROUP BY id_profesional)
SELECT t.id_profesional, array_to_string(list_transform(regexp_extract_all(lower(concat_ws(' ', nullif(trim(p.appaterno), ''), nullif(trim(p.apmaterno), ''), nullif(trim(p.nombre), ''))), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS nombre, CAST(round(t.fees) AS BIGINT) AS honorarios, p.sueldo
FROM t JOIN profesional p ON p.id_profesional = t.id_profesional
WHERE t.fees > 0
