-- Active customers (estado 'A') with credit: padded id, fallbacks, credit standing, e-mail domain.
SELECT numrut, lpad(CAST(numrut AS VARCHAR) || '-' || dvrut, 12, '*') AS rut,
       array_to_string(list_transform(regexp_extract_all(lower(concat_ws(' ', pnombre, appaterno)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS nombre,
       coalesce(CAST(telefono AS VARCHAR), 'Sin teléfono') AS telefono,
       coalesce(CAST(codcomuna AS VARCHAR), 'Sin comuna') AS comuna, estado,
       CASE WHEN saldo * 2 < credito THEN 'Bueno ( $' || CASE WHEN (credito - saldo) < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs((credito - saldo))), ',', '.') || ')'
            WHEN saldo * 10 <= credito * 8 THEN 'Regular ( $' || CASE WHEN saldo < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(saldo)), ',', '.') || ')'
            ELSE 'Critico' END AS estado_credito,
       CASE WHEN correo IS NULL OR strpos(correo, '@') = 0 THEN 'Correo no registrado'
            ELSE upper(substring(correo, strpos(correo, '@') + 1)) END AS dominio
FROM cliente WHERE estado = 'A' AND credito > 0
