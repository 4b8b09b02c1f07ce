-- Per book, the five other books that share most readers with it.
WITH lecturas AS (
    SELECT DISTINCT libroid, alumnoid FROM prestamo WHERE libroid IS NOT NULL AND alumnoid IS NOT NULL
), lectores AS (
    SELECT libroid, count(*) AS n FROM lecturas GROUP BY 1
), pares AS (
    SELECT a.libroid, b.libroid AS otro_libroid, count(*) AS lectores_comunes
    FROM lecturas a JOIN lecturas b ON a.alumnoid = b.alumnoid AND a.libroid <> b.libroid
    GROUP BY 1, 2
), orden AS (
    SELECT *, row_number() OVER (PARTITION BY libroid ORDER BY lectores_comunes DESC, otro_libroid) AS posicion FROM pares
)
SELECT libroid, posicion, otro_libroid, lectores_comunes, lectores_comunes / n AS proporcion
FROM orden JOIN lectores USING (libroid) WHERE posicion <= 5
