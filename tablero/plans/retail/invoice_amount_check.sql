-- Invoices whose tax differs from round(19% of net) or whose total is null or differs from net + tax.
WITH x AS (SELECT numfactura, neto, iva, total, CAST(round(neto * 0.19) AS BIGINT) AS iva_esperado FROM factura),
y AS (SELECT *, neto + iva_esperado AS total_esperado,
             iva <> iva_esperado AS tw, (total IS NULL OR total <> neto + iva) AS ttw FROM x)
SELECT numfactura, neto, iva, total, iva_esperado, total_esperado,
       CASE WHEN tw AND ttw THEN 'AMBOS' WHEN tw THEN 'IVA' ELSE 'TOTAL' END AS motivo
FROM y WHERE tw OR ttw
