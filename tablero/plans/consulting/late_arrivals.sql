-- Per month of job end (start when open): rows, rows loaded more than 30 days late, worst delay.
SELECT CAST(date_trunc('month', coalesce(fin_asesoria, inicio_asesoria)) AS DATE) AS mes, count(*) AS filas,
       count(CASE WHEN date_diff('day', coalesce(fin_asesoria, inicio_asesoria), CAST(registrado_en AS DATE)) > 30 THEN 1 END) AS tardias,
       CAST(max(date_diff('day', coalesce(fin_asesoria, inicio_asesoria), CAST(registrado_en AS DATE))) AS INT) AS max_atraso
FROM asesoria GROUP BY 1
