-- National ids whose check character is missing or fails the modulo-11 check.
SELECT * FROM (SELECT 'empresa' AS tabla, rut_empresa AS numero, dv_empresa AS dv_registrado, CASE WHEN rut_empresa IS NULL THEN NULL WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(rut_empresa) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 11 THEN '0' WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(rut_empresa) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 10 THEN 'K' ELSE CAST((11 - (list_sum(list_transform(string_split(reverse(CAST(abs(rut_empresa) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) AS VARCHAR) END AS dv_calculado FROM empresa) WHERE dv_registrado IS NULL OR upper(trim(dv_registrado)) <> dv_calculado
UNION ALL
SELECT * FROM (SELECT 'profesional' AS tabla, numrun_prof AS numero, dvrun_prof AS dv_registrado, CASE WHEN numrun_prof IS NULL THEN NULL WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrun_prof) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 11 THEN '0' WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrun_prof) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 10 THEN 'K' ELSE CAST((11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrun_prof) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) AS VARCHAR) END AS dv_calculado FROM profesional) WHERE dv_registrado IS NULL OR upper(trim(dv_registrado)) <> dv_calculado
UNION ALL
SELECT * FROM (SELECT 'trabajador' AS tabla, numrut AS numero, dvrut AS dv_registrado, CASE WHEN numrut IS NULL THEN NULL WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 11 THEN '0' WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 10 THEN 'K' ELSE CAST((11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) AS VARCHAR) END AS dv_calculado FROM trabajador) WHERE dv_registrado IS NULL OR upper(trim(dv_registrado)) <> dv_calculado
UNION ALL
SELECT * FROM (SELECT 'asignacion_familiar' AS tabla, numrut_carga AS numero, dvrut_carga AS dv_registrado, CASE WHEN numrut_carga IS NULL THEN NULL WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut_carga) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 11 THEN '0' WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut_carga) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 10 THEN 'K' ELSE CAST((11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut_carga) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) AS VARCHAR) END AS dv_calculado FROM asignacion_familiar) WHERE dv_registrado IS NULL OR upper(trim(dv_registrado)) <> dv_calculado
UNION ALL
SELECT * FROM (SELECT 'cliente' AS tabla, numrut AS numero, dvrut AS dv_registrado, CASE WHEN numrut IS NULL THEN NULL WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 11 THEN '0' WHEN (11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) = 10 THEN 'K' ELSE CAST((11 - (list_sum(list_transform(string_split(reverse(CAST(abs(numrut) AS VARCHAR)), ''), lambda d, i: CAST(d AS INT) * (2 + (i - 1) % 6)))) % 11) AS VARCHAR) END AS dv_calculado FROM cliente) WHERE dv_registrado IS NULL OR upper(trim(dv_registrado)) <> dv_calculado
