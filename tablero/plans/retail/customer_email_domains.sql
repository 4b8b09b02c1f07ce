-- Customers and active customers per trimmed, upper-cased e-mail domain.
SELECT CASE WHEN correo IS NULL OR strpos(correo, '@') = 0 THEN 'Correo no registrado'
            ELSE upper(trim(substring(correo, strpos(correo, '@') + 1))) END AS dominio,
       count(*) AS clientes, count(CASE WHEN estado = 'A' THEN 1 END) AS activos
FROM cliente GROUP BY 1
