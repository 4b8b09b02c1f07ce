-- Job keys with two or more distinct loaded rows: first and latest fee and load time.
WITH d AS (SELECT DISTINCT * FROM asesoria),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria ORDER BY registrado_en, honorario NULLS FIRST) AS rf,
              row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria ORDER BY registrado_en DESC, honorario DESC NULLS LAST) AS rl,
              count(*) OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria) AS v
    FROM d
)
SELECT f.id_profesional, f.cod_empresa, f.inicio_asesoria, f.v AS versiones,
       f.honorario AS honorario_primero, l.honorario AS honorario_ultimo,
       f.registrado_en AS cargado_primero, l.registrado_en AS cargado_ultimo
FROM r f JOIN r l ON l.id_profesional = f.id_profesional AND l.cod_empresa = f.cod_empresa
                 AND l.inicio_asesoria = f.inicio_asesoria AND l.rl = 1
WHERE f.rf = 1 AND f.v >= 2
