-- Open invoices per customer by days overdue on 2026-06-30.
WITH numbered AS (
    SELECT *, TRY_CAST(regexp_extract(regexp_replace(rutcliente, '[^0-9Kk]', '', 'g'), '^([0-9]+)[0-9Kk]$', 1) AS BIGINT) AS number,
        date_diff('day', f_vencimiento, DATE '2026-06-30') AS late, coalesce(total, neto + iva) AS amount
    FROM factura WHERE estado = 'EM' AND fecha <= DATE '2026-06-30'
)
SELECT c.numrut, count(*) AS nro_facturas,
    CAST(coalesce(sum(amount) FILTER (late <= 0), 0) AS BIGINT) AS por_vencer,
    CAST(coalesce(sum(amount) FILTER (late BETWEEN 1 AND 30), 0) AS BIGINT) AS d1_30,
    CAST(coalesce(sum(amount) FILTER (late BETWEEN 31 AND 60), 0) AS BIGINT) AS d31_60,
    CAST(coalesce(sum(amount) FILTER (late BETWEEN 61 AND 90), 0) AS BIGINT) AS d61_90,
    CAST(coalesce(sum(amount) FILTER (late > 90), 0) AS BIGINT) AS d91_mas,
    CAST(coalesce(sum(amount) FILTER (f_vencimiento IS NULL), 0) AS BIGINT) AS sin_vencimiento,
    CAST(sum(amount) AS BIGINT) AS total_abierto,
    CAST(max(late) FILTER (late > 0) AS INT) AS max_atraso
FROM numbered f LEFT JOIN (SELECT DISTINCT numrut FROM cliente) c ON f.number = c.numrut
GROUP BY c.numrut
