-- Child values referencing no parent row, per declared relation.
SELECT 'asesoria.id_profesional>profesional' AS relacion, concat_ws('|', CAST(c.id_profesional AS VARCHAR)) AS valor, count(*) AS filas FROM asesoria c WHERE c.id_profesional IS NOT NULL AND NOT EXISTS (SELECT 1 FROM profesional p WHERE p.id_profesional = c.id_profesional) GROUP BY c.id_profesional
UNION ALL
SELECT 'asesoria.cod_empresa>empresa' AS relacion, concat_ws('|', CAST(c.cod_empresa AS VARCHAR)) AS valor, count(*) AS filas FROM asesoria c WHERE c.cod_empresa IS NOT NULL AND NOT EXISTS (SELECT 1 FROM empresa p WHERE p.cod_empresa = c.cod_empresa) GROUP BY c.cod_empresa
UNION ALL
SELECT 'profesional.numrun_sup>profesional' AS relacion, concat_ws('|', CAST(c.numrun_sup AS VARCHAR)) AS valor, count(*) AS filas FROM profesional c WHERE c.numrun_sup IS NOT NULL AND NOT EXISTS (SELECT 1 FROM profesional p WHERE p.numrun_prof = c.numrun_sup) GROUP BY c.numrun_sup
UNION ALL
SELECT 'tickets_concierto.numrut_t>trabajador' AS relacion, concat_ws('|', CAST(c.numrut_t AS VARCHAR)) AS valor, count(*) AS filas FROM tickets_concierto c WHERE c.numrut_t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trabajador p WHERE p.numrut = c.numrut_t) GROUP BY c.numrut_t
UNION ALL
SELECT 'est_civil.numrut_t>trabajador' AS relacion, concat_ws('|', CAST(c.numrut_t AS VARCHAR)) AS valor, count(*) AS filas FROM est_civil c WHERE c.numrut_t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trabajador p WHERE p.numrut = c.numrut_t) GROUP BY c.numrut_t
UNION ALL
SELECT 'asignacion_familiar.numrut_t>trabajador' AS relacion, concat_ws('|', CAST(c.numrut_t AS VARCHAR)) AS valor, count(*) AS filas FROM asignacion_familiar c WHERE c.numrut_t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trabajador p WHERE p.numrut = c.numrut_t) GROUP BY c.numrut_t
UNION ALL
SELECT 'prestamo.libroid,ejemplarid>ejemplar' AS relacion, concat_ws('|', CAST(c.libroid AS VARCHAR), CAST(c.ejemplarid AS VARCHAR)) AS valor, count(*) AS filas FROM prestamo c WHERE c.libroid IS NOT NULL AND c.ejemplarid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ejemplar p WHERE p.libroid = c.libroid AND p.ejemplarid = c.ejemplarid) GROUP BY c.libroid, c.ejemplarid
UNION ALL
SELECT 'profesional.cod_profesion>referencia' AS relacion, concat_ws('|', CAST(c.cod_profesion AS VARCHAR)) AS valor, count(*) AS filas FROM profesional c WHERE c.cod_profesion IS NOT NULL AND NOT EXISTS (SELECT 1 FROM referencia p WHERE p.codigo = c.cod_profesion AND p.dominio = 'profesion') GROUP BY c.cod_profesion
UNION ALL
SELECT 'profesional.cod_tpcontrato>referencia' AS relacion, concat_ws('|', CAST(c.cod_tpcontrato AS VARCHAR)) AS valor, count(*) AS filas FROM profesional c WHERE c.cod_tpcontrato IS NOT NULL AND NOT EXISTS (SELECT 1 FROM referencia p WHERE p.codigo = c.cod_tpcontrato AND p.dominio = 'tipo_contrato') GROUP BY c.cod_tpcontrato
UNION ALL
SELECT 'profesional.cod_isapre>referencia' AS relacion, concat_ws('|', CAST(c.cod_isapre AS VARCHAR)) AS valor, count(*) AS filas FROM profesional c WHERE c.cod_isapre IS NOT NULL AND NOT EXISTS (SELECT 1 FROM referencia p WHERE p.codigo = c.cod_isapre AND p.dominio = 'isapre') GROUP BY c.cod_isapre
UNION ALL
SELECT 'trabajador.cod_isapre>referencia' AS relacion, concat_ws('|', CAST(c.cod_isapre AS VARCHAR)) AS valor, count(*) AS filas FROM trabajador c WHERE c.cod_isapre IS NOT NULL AND NOT EXISTS (SELECT 1 FROM referencia p WHERE p.codigo = c.cod_isapre AND p.dominio = 'isapre') GROUP BY c.cod_isapre
UNION ALL
SELECT 'empresa.cod_sector>referencia' AS relacion, concat_ws('|', CAST(c.cod_sector AS VARCHAR)) AS valor, count(*) AS filas FROM empresa c WHERE c.cod_sector IS NOT NULL AND NOT EXISTS (SELECT 1 FROM referencia p WHERE p.codigo = c.cod_sector AND p.dominio = 'sector') GROUP BY c.cod_sector
UNION ALL
SELECT 'trabajador.id_ciudad>referencia' AS relacion, concat_ws('|', CAST(c.id_ciudad AS VARCHAR)) AS valor, count(*) AS filas FROM trabajador c WHERE c.id_ciudad IS NOT NULL AND NOT EXISTS (SELECT 1 FROM referencia p WHERE p.codigo = c.id_ciudad AND p.dominio = 'ciudad') GROUP BY c.id_ciudad
UNION ALL
SELECT 'prestamo.carreraid>referencia' AS relacion, concat_ws('|', CAST(c.carreraid AS VARCHAR)) AS valor, count(*) AS filas FROM prestamo c WHERE c.carreraid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM referencia p WHERE p.codigo = c.carreraid AND p.dominio = 'carrera') GROUP BY c.carreraid
