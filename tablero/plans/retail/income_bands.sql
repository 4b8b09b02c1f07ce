-- Customers with a mobile and income 100,000 to 900,000, in four income bands.
SELECT numrut, CASE WHEN numrut < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(numrut)), ',', '.') || '-' || upper(dvrut) AS rut,
       array_to_string(list_transform(regexp_extract_all(lower(concat_ws(' ', pnombre, appaterno, apmaterno)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS nombre,
       array_to_string(list_transform(regexp_extract_all(lower(direccion), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS direccion, renta,
       CAST(CASE WHEN renta > 500000 THEN 1 WHEN renta BETWEEN 400000 AND 500000 THEN 2
                 WHEN renta BETWEEN 200000 AND 399999 THEN 3 ELSE 4 END AS INT) AS tramo
FROM cliente WHERE celular IS NOT NULL AND renta BETWEEN 100000 AND 900000
