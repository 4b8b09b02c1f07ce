-- Monthly jobs and fees per sector with the month's share of the sector-year total.
WITH jobs AS (
    SELECT id_profesional, cod_empresa, inicio_asesoria, honorario, fin_asesoria, registrado_en FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria
    ) WHERE rn = 1
),
x AS (
    SELECT e.cod_sector, date_trunc('month', j.fin_asesoria) AS mes, count(*) AS n, coalesce(sum(j.honorario), 0) AS monto
    FROM jobs j LEFT JOIN empresa e ON e.cod_empresa = j.cod_empresa
    WHERE j.fin_asesoria IS NOT NULL GROUP BY 1, 2
),
y AS (SELECT *, sum(monto) OVER (PARTITION BY cod_sector, year(mes)) AS yt FROM x)
SELECT CAST(y.cod_sector AS INT) AS cod_sector, trim(r.descripcion) AS sector, CAST(y.mes AS DATE) AS mes,
       CAST(y.n AS BIGINT) AS nro_asesorias, CAST(y.monto AS DECIMAL(38,2)) AS monto,
       CAST(CASE WHEN y.yt <> 0 THEN round(CAST(y.monto AS DOUBLE) / CAST(y.yt AS DOUBLE), 4) END AS DECIMAL(10,4)) AS participacion
FROM y LEFT JOIN referencia r ON r.dominio = 'sector' AND r.codigo = y.cod_sector
