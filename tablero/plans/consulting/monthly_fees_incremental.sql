-- Per consultant and month of job end: jobs (latest load per key) and exact fee total.
WITH jobs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_profesional, cod_empresa, inicio_asesoria
                                     ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS rn
        FROM asesoria) WHERE rn = 1
)
SELECT id_profesional, CAST(date_trunc('month', fin_asesoria) AS DATE) AS mes, count(*) AS nro_asesorias,
       CAST(coalesce(sum(honorario), 0) AS DECIMAL(38,2)) AS monto
FROM jobs WHERE fin_asesoria IS NOT NULL GROUP BY 1, 2
