-- Per year of invoice: count and total per payment method, and overall.
SELECT CAST(year(fecha) AS INT) AS anio, count(CASE WHEN codpago = 1 THEN 1 END) AS n_efectivo, CAST(coalesce(sum(CASE WHEN codpago = 1 THEN coalesce(total, 0) END), 0) AS BIGINT) AS monto_efectivo, count(CASE WHEN codpago = 2 THEN 1 END) AS n_debito, CAST(coalesce(sum(CASE WHEN codpago = 2 THEN coalesce(total, 0) END), 0) AS BIGINT) AS monto_debito, count(CASE WHEN codpago = 3 THEN 1 END) AS n_credito, CAST(coalesce(sum(CASE WHEN codpago = 3 THEN coalesce(total, 0) END), 0) AS BIGINT) AS monto_credito, count(CASE WHEN codpago IS NULL OR codpago NOT IN (1, 2, 3) THEN 1 END) AS n_cheque, CAST(coalesce(sum(CASE WHEN codpago IS NULL OR codpago NOT IN (1, 2, 3) THEN coalesce(total, 0) END), 0) AS BIGINT) AS monto_cheque,
       count(*) AS n_total, CAST(sum(coalesce(total, 0)) AS BIGINT) AS monto_total
FROM factura GROUP BY 1
