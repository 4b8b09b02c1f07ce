-- Values longer or wider than the declared column size.
SELECT 'empresa' AS tabla, 'nombre_empresa' AS columna, 40 AS limite, count(*) AS filas, CAST(max(length(nombre_empresa)) AS INT) AS max_visto FROM empresa WHERE length(nombre_empresa) > 40 HAVING count(*) > 0
UNION ALL
SELECT 'profesional' AS tabla, 'appaterno' AS columna, 15 AS limite, count(*) AS filas, CAST(max(length(appaterno)) AS INT) AS max_visto FROM profesional WHERE length(appaterno) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'profesional' AS tabla, 'apmaterno' AS columna, 15 AS limite, count(*) AS filas, CAST(max(length(apmaterno)) AS INT) AS max_visto FROM profesional WHERE length(apmaterno) > 15 HAVING count(*) > 0
UNION ALL
SELECT 'profesional' AS tabla, 'nombre' AS columna, 20 AS limite, count(*) AS filas, CAST(max(length(nombre)) AS INT) AS max_visto FROM profesional WHERE length(nombre) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'profesional' AS tabla, 'sueldo' AS columna, 8 AS limite, count(*) AS filas, CAST(max(length(CAST(abs(sueldo) AS VARCHAR))) AS INT) AS max_visto FROM profesional WHERE length(CAST(abs(sueldo) AS VARCHAR)) > 8 HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'appaterno' AS columna, 20 AS limite, count(*) AS filas, CAST(max(length(appaterno)) AS INT) AS max_visto FROM trabajador WHERE length(appaterno) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'apmaterno' AS columna, 20 AS limite, count(*) AS filas, CAST(max(length(apmaterno)) AS INT) AS max_visto FROM trabajador WHERE length(apmaterno) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'nombre' AS columna, 25 AS limite, count(*) AS filas, CAST(max(length(nombre)) AS INT) AS max_visto FROM trabajador WHERE length(nombre) > 25 HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'direccion' AS columna, 35 AS limite, count(*) AS filas, CAST(max(length(direccion)) AS INT) AS max_visto FROM trabajador WHERE length(direccion) > 35 HAVING count(*) > 0
UNION ALL
SELECT 'trabajador' AS tabla, 'sueldo_base' AS columna, 7 AS limite, count(*) AS filas, CAST(max(length(CAST(abs(sueldo_base) AS VARCHAR))) AS INT) AS max_visto FROM trabajador WHERE length(CAST(abs(sueldo_base) AS VARCHAR)) > 7 HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'pnombre' AS columna, 50 AS limite, count(*) AS filas, CAST(max(length(pnombre)) AS INT) AS max_visto FROM cliente WHERE length(pnombre) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'direccion' AS columna, 50 AS limite, count(*) AS filas, CAST(max(length(direccion)) AS INT) AS max_visto FROM cliente WHERE length(direccion) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'correo' AS columna, 20 AS limite, count(*) AS filas, CAST(max(length(correo)) AS INT) AS max_visto FROM cliente WHERE length(correo) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'credito' AS columna, 7 AS limite, count(*) AS filas, CAST(max(length(CAST(abs(credito) AS VARCHAR))) AS INT) AS max_visto FROM cliente WHERE length(CAST(abs(credito) AS VARCHAR)) > 7 HAVING count(*) > 0
UNION ALL
SELECT 'cliente' AS tabla, 'saldo' AS columna, 7 AS limite, count(*) AS filas, CAST(max(length(CAST(abs(saldo) AS VARCHAR))) AS INT) AS max_visto FROM cliente WHERE length(CAST(abs(saldo) AS VARCHAR)) > 7 HAVING count(*) > 0
