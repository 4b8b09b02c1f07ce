-- Every month's jobs and fees at every month-end from 2018-01 to 2026-06, each computed anew from the rows loaded until then.
WITH months AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS m),
closings AS (SELECT last_day(m) AS cierre FROM months),
known AS (
    SELECT c.cierre, a.*, row_number() OVER (
        PARTITION BY c.cierre, id_profesional, cod_empresa, inicio_asesoria
        ORDER BY registrado_en DESC, honorario DESC NULLS LAST, fin_asesoria DESC NULLS LAST) AS place
    FROM closings c JOIN asesoria a ON a.registrado_en::DATE <= c.cierre
), totals AS (
    SELECT cierre, date_trunc('month', fin_asesoria)::DATE AS mes, count(*) AS n, sum(coalesce(honorario, 0)) AS fees
    FROM known WHERE place = 1 GROUP BY ALL
), rows AS (
    SELECT m AS mes, c.cierre, coalesce(n, 0) AS nro_asesorias, round(coalesce(fees, 0), 2)::DECIMAL(38,2) AS monto
    FROM months JOIN closings c ON m <= c.cierre LEFT JOIN totals t ON t.mes = m AND t.cierre = c.cierre
)
SELECT mes, cierre, nro_asesorias, monto, (monto - lag(monto) OVER (PARTITION BY mes ORDER BY cierre))::DECIMAL(38,2) AS cambio FROM rows
