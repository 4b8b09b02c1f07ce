-- Invoices per customer and state; the id's last digit or K is its check character.
WITH numbered AS (
    SELECT *, TRY_CAST(regexp_extract(regexp_replace(rutcliente, '[^0-9Kk]', '', 'g'), '^([0-9]+)[0-9Kk]$', 1) AS BIGINT) AS number
    FROM factura
)
SELECT c.numrut, f.estado, count(*) AS nro_facturas, CAST(coalesce(sum(f.total), 0) AS BIGINT) AS total_facturado,
    min(f.fecha) AS primera_fecha, max(f.fecha) AS ultima_fecha
FROM numbered f LEFT JOIN (SELECT DISTINCT numrut FROM cliente) c ON f.number = c.numrut
GROUP BY c.numrut, f.estado
