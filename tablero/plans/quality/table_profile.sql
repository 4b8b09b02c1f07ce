-- Rows, nulls, distinct values, minimum and maximum of every column.
SELECT 'referencia' AS tabla, 'dominio' AS columna, count(*) AS filas, count(*) - count(dominio) AS nulos, count(DISTINCT dominio) AS distintos, CAST(min(dominio) AS VARCHAR) AS minimo, CAST(max(dominio) AS VARCHAR) AS maximo FROM referencia
UNION ALL
SELECT 'referencia' AS tabla, 'codigo' AS columna, count(*) AS filas, count(*) - count(codigo) AS nulos, count(DISTINCT codigo) AS distintos, CAST(min(codigo) AS VARCHAR) AS minimo, CAST(max(codigo) AS VARCHAR) AS maximo FROM referencia
UNION ALL
SELECT 'referencia' AS tabla, 'descripcion' AS columna, count(*) AS filas, count(*) - count(descripcion) AS nulos, count(DISTINCT descripcion) AS distintos, CAST(min(descripcion) AS VARCHAR) AS minimo, CAST(max(descripcion) AS VARCHAR) AS maximo FROM referencia
UNION ALL
SELECT 'referencia' AS tabla, 'porcentaje' AS columna, count(*) AS filas, count(*) - count(porcentaje) AS nulos, count(DISTINCT porcentaje) AS distintos, CAST(min(porcentaje) AS VARCHAR) AS minimo, CAST(max(porcentaje) AS VARCHAR) AS maximo FROM referencia
UNION ALL
SELECT 'referencia' AS tabla, 'limite_inferior' AS columna, count(*) AS filas, count(*) - count(limite_inferior) AS nulos, count(DISTINCT limite_inferior) AS distintos, CAST(min(limite_inferior) AS VARCHAR) AS minimo, CAST(max(limite_inferior) AS VARCHAR) AS maximo FROM referencia
UNION ALL
SELECT 'referencia' AS tabla, 'limite_superior' AS columna, count(*) AS filas, count(*) - count(limite_superior) AS nulos, count(DISTINCT limite_superior) AS distintos, CAST(min(limite_superior) AS VARCHAR) AS minimo, CAST(max(limite_superior) AS VARCHAR) AS maximo FROM referencia
UNION ALL
SELECT 'empresa' AS tabla, 'cod_empresa' AS columna, count(*) AS filas, count(*) - count(cod_empresa) AS nulos, count(DISTINCT cod_empresa) AS distintos, CAST(min(cod_empresa) AS VARCHAR) AS minimo, CAST(max(cod_empresa) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'empresa' AS tabla, 'rut_empresa' AS columna, count(*) AS filas, count(*) - count(rut_empresa) AS nulos, count(DISTINCT rut_empresa) AS distintos, CAST(min(rut_empresa) AS VARCHAR) AS minimo, CAST(max(rut_empresa) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'empresa' AS tabla, 'dv_empresa' AS columna, count(*) AS filas, count(*) - count(dv_empresa) AS nulos, count(DISTINCT dv_empresa) AS distintos, CAST(min(dv_empresa) AS VARCHAR) AS minimo, CAST(max(dv_empresa) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'empresa' AS tabla, 'nombre_empresa' AS columna, count(*) AS filas, count(*) - count(nombre_empresa) AS nulos, count(DISTINCT nombre_empresa) AS distintos, CAST(min(nombre_empresa) AS VARCHAR) AS minimo, CAST(max(nombre_empresa) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'empresa' AS tabla, 'cod_comuna' AS columna, count(*) AS filas, count(*) - count(cod_comuna) AS nulos, count(DISTINCT cod_comuna) AS distintos, CAST(min(cod_comuna) AS VARCHAR) AS minimo, CAST(max(cod_comuna) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'empresa' AS tabla, 'cod_sector' AS columna, count(*) AS filas, count(*) - count(cod_sector) AS nulos, count(DISTINCT cod_sector) AS distintos, CAST(min(cod_sector) AS VARCHAR) AS minimo, CAST(max(cod_sector) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'empresa' AS tabla, 'iva_declarado' AS columna, count(*) AS filas, count(*) - count(iva_declarado) AS nulos, count(DISTINCT iva_declarado) AS distintos, CAST(min(iva_declarado) AS VARCHAR) AS minimo, CAST(max(iva_declarado) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'empresa' AS tabla, 'fecha_iniciacion_actividades' AS columna, count(*) AS filas, count(*) - count(fecha_iniciacion_actividades) AS nulos, count(DISTINCT fecha_iniciacion_actividades) AS distintos, CAST(min(fecha_iniciacion_actividades) AS VARCHAR) AS minimo, CAST(max(fecha_iniciacion_actividades) AS VARCHAR) AS maximo FROM empresa
UNION ALL
SELECT 'profesional' AS tabla, 'id_profesional' AS columna, count(*) AS filas, count(*) - count(id_profesional) AS nulos, count(DISTINCT id_profesional) AS distintos, CAST(min(id_profesional) AS VARCHAR) AS minimo, CAST(max(id_profesional) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'numrun_prof' AS columna, count(*) AS filas, count(*) - count(numrun_prof) AS nulos, count(DISTINCT numrun_prof) AS distintos, CAST(min(numrun_prof) AS VARCHAR) AS minimo, CAST(max(numrun_prof) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'dvrun_prof' AS columna, count(*) AS filas, count(*) - count(dvrun_prof) AS nulos, count(DISTINCT dvrun_prof) AS distintos, CAST(min(dvrun_prof) AS VARCHAR) AS minimo, CAST(max(dvrun_prof) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'appaterno' AS columna, count(*) AS filas, count(*) - count(appaterno) AS nulos, count(DISTINCT appaterno) AS distintos, CAST(min(appaterno) AS VARCHAR) AS minimo, CAST(max(appaterno) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'apmaterno' AS columna, count(*) AS filas, count(*) - count(apmaterno) AS nulos, count(DISTINCT apmaterno) AS distintos, CAST(min(apmaterno) AS VARCHAR) AS minimo, CAST(max(apmaterno) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'nombre' AS columna, count(*) AS filas, count(*) - count(nombre) AS nulos, count(DISTINCT nombre) AS distintos, CAST(min(nombre) AS VARCHAR) AS minimo, CAST(max(nombre) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'cod_comuna' AS columna, count(*) AS filas, count(*) - count(cod_comuna) AS nulos, count(DISTINCT cod_comuna) AS distintos, CAST(min(cod_comuna) AS VARCHAR) AS minimo, CAST(max(cod_comuna) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'cod_profesion' AS columna, count(*) AS filas, count(*) - count(cod_profesion) AS nulos, count(DISTINCT cod_profesion) AS distintos, CAST(min(cod_profesion) AS VARCHAR) AS minimo, CAST(max(cod_profesion) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'cod_estcivil' AS columna, count(*) AS filas, count(*) - count(cod_estcivil) AS nulos, count(DISTINCT cod_estcivil) AS distintos, CAST(min(cod_estcivil) AS VARCHAR) AS minimo, CAST(max(cod_estcivil) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'puntaje' AS columna, count(*) AS filas, count(*) - count(puntaje) AS nulos, count(DISTINCT puntaje) AS distintos, CAST(min(puntaje) AS VARCHAR) AS minimo, CAST(max(puntaje) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'sueldo' AS columna, count(*) AS filas, count(*) - count(sueldo) AS nulos, count(DISTINCT sueldo) AS distintos, CAST(min(sueldo) AS VARCHAR) AS minimo, CAST(max(sueldo) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'comision' AS columna, count(*) AS filas, count(*) - count(comision) AS nulos, count(DISTINCT comision) AS distintos, CAST(min(comision) AS VARCHAR) AS minimo, CAST(max(comision) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'cod_afp' AS columna, count(*) AS filas, count(*) - count(cod_afp) AS nulos, count(DISTINCT cod_afp) AS distintos, CAST(min(cod_afp) AS VARCHAR) AS minimo, CAST(max(cod_afp) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'cod_isapre' AS columna, count(*) AS filas, count(*) - count(cod_isapre) AS nulos, count(DISTINCT cod_isapre) AS distintos, CAST(min(cod_isapre) AS VARCHAR) AS minimo, CAST(max(cod_isapre) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'cod_tpcontrato' AS columna, count(*) AS filas, count(*) - count(cod_tpcontrato) AS nulos, count(DISTINCT cod_tpcontrato) AS distintos, CAST(min(cod_tpcontrato) AS VARCHAR) AS minimo, CAST(max(cod_tpcontrato) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'profesional' AS tabla, 'numrun_sup' AS columna, count(*) AS filas, count(*) - count(numrun_sup) AS nulos, count(DISTINCT numrun_sup) AS distintos, CAST(min(numrun_sup) AS VARCHAR) AS minimo, CAST(max(numrun_sup) AS VARCHAR) AS maximo FROM profesional
UNION ALL
SELECT 'asesoria' AS tabla, 'id_profesional' AS columna, count(*) AS filas, count(*) - count(id_profesional) AS nulos, count(DISTINCT id_profesional) AS distintos, CAST(min(id_profesional) AS VARCHAR) AS minimo, CAST(max(id_profesional) AS VARCHAR) AS maximo FROM asesoria
UNION ALL
SELECT 'asesoria' AS tabla, 'cod_empresa' AS columna, count(*) AS filas, count(*) - count(cod_empresa) AS nulos, count(DISTINCT cod_empresa) AS distintos, CAST(min(cod_empresa) AS VARCHAR) AS minimo, CAST(max(cod_empresa) AS VARCHAR) AS maximo FROM asesoria
UNION ALL
SELECT 'asesoria' AS tabla, 'honorario' AS columna, count(*) AS filas, count(*) - count(honorario) AS nulos, count(DISTINCT honorario) AS distintos, CAST(min(honorario) AS VARCHAR) AS minimo, CAST(max(honorario) AS VARCHAR) AS maximo FROM asesoria
UNION ALL
SELECT 'asesoria' AS tabla, 'inicio_asesoria' AS columna, count(*) AS filas, count(*) - count(inicio_asesoria) AS nulos, count(DISTINCT inicio_asesoria) AS distintos, CAST(min(inicio_asesoria) AS VARCHAR) AS minimo, CAST(max(inicio_asesoria) AS VARCHAR) AS maximo FROM asesoria
UNION ALL
SELECT 'asesoria' AS tabla, 'fin_asesoria' AS columna, count(*) AS filas, count(*) - count(fin_asesoria) AS nulos, count(DISTINCT fin_asesoria) AS distintos, CAST(min(fin_asesoria) AS VARCHAR) AS minimo, CAST(max(fin_asesoria) AS VARCHAR) AS maximo FROM asesoria
UNION ALL
SELECT 'asesoria' AS tabla, 'registrado_en' AS columna, count(*) AS filas, count(*) - count(registrado_en) AS nulos, count(DISTINCT registrado_en) AS distintos, strftime(min(registrado_en), '%Y-%m-%d %H:%M:%S.%f') AS minimo, strftime(max(registrado_en), '%Y-%m-%d %H:%M:%S.%f') AS maximo FROM asesoria
UNION ALL
SELECT 'trabajador' AS tabla, 'numrut' AS columna, count(*) AS filas, count(*) - count(numrut) AS nulos, count(DISTINCT numrut) AS distintos, CAST(min(numrut) AS VARCHAR) AS minimo, CAST(max(numrut) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'dvrut' AS columna, count(*) AS filas, count(*) - count(dvrut) AS nulos, count(DISTINCT dvrut) AS distintos, CAST(min(dvrut) AS VARCHAR) AS minimo, CAST(max(dvrut) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'appaterno' AS columna, count(*) AS filas, count(*) - count(appaterno) AS nulos, count(DISTINCT appaterno) AS distintos, CAST(min(appaterno) AS VARCHAR) AS minimo, CAST(max(appaterno) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'apmaterno' AS columna, count(*) AS filas, count(*) - count(apmaterno) AS nulos, count(DISTINCT apmaterno) AS distintos, CAST(min(apmaterno) AS VARCHAR) AS minimo, CAST(max(apmaterno) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'nombre' AS columna, count(*) AS filas, count(*) - count(nombre) AS nulos, count(DISTINCT nombre) AS distintos, CAST(min(nombre) AS VARCHAR) AS minimo, CAST(max(nombre) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'direccion' AS columna, count(*) AS filas, count(*) - count(direccion) AS nulos, count(DISTINCT direccion) AS distintos, CAST(min(direccion) AS VARCHAR) AS minimo, CAST(max(direccion) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'fonofijo' AS columna, count(*) AS filas, count(*) - count(fonofijo) AS nulos, count(DISTINCT fonofijo) AS distintos, CAST(min(fonofijo) AS VARCHAR) AS minimo, CAST(max(fonofijo) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'fecnac' AS columna, count(*) AS filas, count(*) - count(fecnac) AS nulos, count(DISTINCT fecnac) AS distintos, CAST(min(fecnac) AS VARCHAR) AS minimo, CAST(max(fecnac) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'fecing' AS columna, count(*) AS filas, count(*) - count(fecing) AS nulos, count(DISTINCT fecing) AS distintos, CAST(min(fecing) AS VARCHAR) AS minimo, CAST(max(fecing) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'sueldo_base' AS columna, count(*) AS filas, count(*) - count(sueldo_base) AS nulos, count(DISTINCT sueldo_base) AS distintos, CAST(min(sueldo_base) AS VARCHAR) AS minimo, CAST(max(sueldo_base) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'id_ciudad' AS columna, count(*) AS filas, count(*) - count(id_ciudad) AS nulos, count(DISTINCT id_ciudad) AS distintos, CAST(min(id_ciudad) AS VARCHAR) AS minimo, CAST(max(id_ciudad) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'id_categoria_t' AS columna, count(*) AS filas, count(*) - count(id_categoria_t) AS nulos, count(DISTINCT id_categoria_t) AS distintos, CAST(min(id_categoria_t) AS VARCHAR) AS minimo, CAST(max(id_categoria_t) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'id_escolaridad_t' AS columna, count(*) AS filas, count(*) - count(id_escolaridad_t) AS nulos, count(DISTINCT id_escolaridad_t) AS distintos, CAST(min(id_escolaridad_t) AS VARCHAR) AS minimo, CAST(max(id_escolaridad_t) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'cod_afp' AS columna, count(*) AS filas, count(*) - count(cod_afp) AS nulos, count(DISTINCT cod_afp) AS distintos, CAST(min(cod_afp) AS VARCHAR) AS minimo, CAST(max(cod_afp) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'cod_isapre' AS columna, count(*) AS filas, count(*) - count(cod_isapre) AS nulos, count(DISTINCT cod_isapre) AS distintos, CAST(min(cod_isapre) AS VARCHAR) AS minimo, CAST(max(cod_isapre) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'trabajador' AS tabla, 'id_sucursal' AS columna, count(*) AS filas, count(*) - count(id_sucursal) AS nulos, count(DISTINCT id_sucursal) AS distintos, CAST(min(id_sucursal) AS VARCHAR) AS minimo, CAST(max(id_sucursal) AS VARCHAR) AS maximo FROM trabajador
UNION ALL
SELECT 'tickets_concierto' AS tabla, 'nro_ticket' AS columna, count(*) AS filas, count(*) - count(nro_ticket) AS nulos, count(DISTINCT nro_ticket) AS distintos, CAST(min(nro_ticket) AS VARCHAR) AS minimo, CAST(max(nro_ticket) AS VARCHAR) AS maximo FROM tickets_concierto
UNION ALL
SELECT 'tickets_concierto' AS tabla, 'fecha_ticket' AS columna, count(*) AS filas, count(*) - count(fecha_ticket) AS nulos, count(DISTINCT fecha_ticket) AS distintos, CAST(min(fecha_ticket) AS VARCHAR) AS minimo, CAST(max(fecha_ticket) AS VARCHAR) AS maximo FROM tickets_concierto
UNION ALL
SELECT 'tickets_concierto' AS tabla, 'monto_ticket' AS columna, count(*) AS filas, count(*) - count(monto_ticket) AS nulos, count(DISTINCT monto_ticket) AS distintos, CAST(min(monto_ticket) AS VARCHAR) AS minimo, CAST(max(monto_ticket) AS VARCHAR) AS maximo FROM tickets_concierto
UNION ALL
SELECT 'tickets_concierto' AS tabla, 'id_cliente' AS columna, count(*) AS filas, count(*) - count(id_cliente) AS nulos, count(DISTINCT id_cliente) AS distintos, CAST(min(id_cliente) AS VARCHAR) AS minimo, CAST(max(id_cliente) AS VARCHAR) AS maximo FROM tickets_concierto
UNION ALL
SELECT 'tickets_concierto' AS tabla, 'numrut_t' AS columna, count(*) AS filas, count(*) - count(numrut_t) AS nulos, count(DISTINCT numrut_t) AS distintos, CAST(min(numrut_t) AS VARCHAR) AS minimo, CAST(max(numrut_t) AS VARCHAR) AS maximo FROM tickets_concierto
UNION ALL
SELECT 'tickets_concierto' AS tabla, 'valor_comision' AS columna, count(*) AS filas, count(*) - count(valor_comision) AS nulos, count(DISTINCT valor_comision) AS distintos, CAST(min(valor_comision) AS VARCHAR) AS minimo, CAST(max(valor_comision) AS VARCHAR) AS maximo FROM tickets_concierto
UNION ALL
SELECT 'tickets_concierto' AS tabla, 'registrado_en' AS columna, count(*) AS filas, count(*) - count(registrado_en) AS nulos, count(DISTINCT registrado_en) AS distintos, strftime(min(registrado_en), '%Y-%m-%d %H:%M:%S.%f') AS minimo, strftime(max(registrado_en), '%Y-%m-%d %H:%M:%S.%f') AS maximo FROM tickets_concierto
UNION ALL
SELECT 'est_civil' AS tabla, 'numrut_t' AS columna, count(*) AS filas, count(*) - count(numrut_t) AS nulos, count(DISTINCT numrut_t) AS distintos, CAST(min(numrut_t) AS VARCHAR) AS minimo, CAST(max(numrut_t) AS VARCHAR) AS maximo FROM est_civil
UNION ALL
SELECT 'est_civil' AS tabla, 'id_estcivil_est' AS columna, count(*) AS filas, count(*) - count(id_estcivil_est) AS nulos, count(DISTINCT id_estcivil_est) AS distintos, CAST(min(id_estcivil_est) AS VARCHAR) AS minimo, CAST(max(id_estcivil_est) AS VARCHAR) AS maximo FROM est_civil
UNION ALL
SELECT 'est_civil' AS tabla, 'fecini_estcivil' AS columna, count(*) AS filas, count(*) - count(fecini_estcivil) AS nulos, count(DISTINCT fecini_estcivil) AS distintos, CAST(min(fecini_estcivil) AS VARCHAR) AS minimo, CAST(max(fecini_estcivil) AS VARCHAR) AS maximo FROM est_civil
UNION ALL
SELECT 'est_civil' AS tabla, 'fecter_estcivil' AS columna, count(*) AS filas, count(*) - count(fecter_estcivil) AS nulos, count(DISTINCT fecter_estcivil) AS distintos, CAST(min(fecter_estcivil) AS VARCHAR) AS minimo, CAST(max(fecter_estcivil) AS VARCHAR) AS maximo FROM est_civil
UNION ALL
SELECT 'asignacion_familiar' AS tabla, 'numrut_carga' AS columna, count(*) AS filas, count(*) - count(numrut_carga) AS nulos, count(DISTINCT numrut_carga) AS distintos, CAST(min(numrut_carga) AS VARCHAR) AS minimo, CAST(max(numrut_carga) AS VARCHAR) AS maximo FROM asignacion_familiar
UNION ALL
SELECT 'asignacion_familiar' AS tabla, 'dvrut_carga' AS columna, count(*) AS filas, count(*) - count(dvrut_carga) AS nulos, count(DISTINCT dvrut_carga) AS distintos, CAST(min(dvrut_carga) AS VARCHAR) AS minimo, CAST(max(dvrut_carga) AS VARCHAR) AS maximo FROM asignacion_familiar
UNION ALL
SELECT 'asignacion_familiar' AS tabla, 'appaterno_carga' AS columna, count(*) AS filas, count(*) - count(appaterno_carga) AS nulos, count(DISTINCT appaterno_carga) AS distintos, CAST(min(appaterno_carga) AS VARCHAR) AS minimo, CAST(max(appaterno_carga) AS VARCHAR) AS maximo FROM asignacion_familiar
UNION ALL
SELECT 'asignacion_familiar' AS tabla, 'apmaterno_carga' AS columna, count(*) AS filas, count(*) - count(apmaterno_carga) AS nulos, count(DISTINCT apmaterno_carga) AS distintos, CAST(min(apmaterno_carga) AS VARCHAR) AS minimo, CAST(max(apmaterno_carga) AS VARCHAR) AS maximo FROM asignacion_familiar
UNION ALL
SELECT 'asignacion_familiar' AS tabla, 'nombre_carga' AS columna, count(*) AS filas, count(*) - count(nombre_carga) AS nulos, count(DISTINCT nombre_carga) AS distintos, CAST(min(nombre_carga) AS VARCHAR) AS minimo, CAST(max(nombre_carga) AS VARCHAR) AS maximo FROM asignacion_familiar
UNION ALL
SELECT 'asignacion_familiar' AS tabla, 'numrut_t' AS columna, count(*) AS filas, count(*) - count(numrut_t) AS nulos, count(DISTINCT numrut_t) AS distintos, CAST(min(numrut_t) AS VARCHAR) AS minimo, CAST(max(numrut_t) AS VARCHAR) AS maximo FROM asignacion_familiar
UNION ALL
SELECT 'cliente' AS tabla, 'numrut' AS columna, count(*) AS filas, count(*) - count(numrut) AS nulos, count(DISTINCT numrut) AS distintos, CAST(min(numrut) AS VARCHAR) AS minimo, CAST(max(numrut) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'dvrut' AS columna, count(*) AS filas, count(*) - count(dvrut) AS nulos, count(DISTINCT dvrut) AS distintos, CAST(min(dvrut) AS VARCHAR) AS minimo, CAST(max(dvrut) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'pnombre' AS columna, count(*) AS filas, count(*) - count(pnombre) AS nulos, count(DISTINCT pnombre) AS distintos, CAST(min(pnombre) AS VARCHAR) AS minimo, CAST(max(pnombre) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'snombre' AS columna, count(*) AS filas, count(*) - count(snombre) AS nulos, count(DISTINCT snombre) AS distintos, CAST(min(snombre) AS VARCHAR) AS minimo, CAST(max(snombre) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'appaterno' AS columna, count(*) AS filas, count(*) - count(appaterno) AS nulos, count(DISTINCT appaterno) AS distintos, CAST(min(appaterno) AS VARCHAR) AS minimo, CAST(max(appaterno) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'apmaterno' AS columna, count(*) AS filas, count(*) - count(apmaterno) AS nulos, count(DISTINCT apmaterno) AS distintos, CAST(min(apmaterno) AS VARCHAR) AS minimo, CAST(max(apmaterno) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'direccion' AS columna, count(*) AS filas, count(*) - count(direccion) AS nulos, count(DISTINCT direccion) AS distintos, CAST(min(direccion) AS VARCHAR) AS minimo, CAST(max(direccion) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'codcomuna' AS columna, count(*) AS filas, count(*) - count(codcomuna) AS nulos, count(DISTINCT codcomuna) AS distintos, CAST(min(codcomuna) AS VARCHAR) AS minimo, CAST(max(codcomuna) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'telefono' AS columna, count(*) AS filas, count(*) - count(telefono) AS nulos, count(DISTINCT telefono) AS distintos, CAST(min(telefono) AS VARCHAR) AS minimo, CAST(max(telefono) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'celular' AS columna, count(*) AS filas, count(*) - count(celular) AS nulos, count(DISTINCT celular) AS distintos, CAST(min(celular) AS VARCHAR) AS minimo, CAST(max(celular) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'correo' AS columna, count(*) AS filas, count(*) - count(correo) AS nulos, count(DISTINCT correo) AS distintos, CAST(min(correo) AS VARCHAR) AS minimo, CAST(max(correo) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'estado' AS columna, count(*) AS filas, count(*) - count(estado) AS nulos, count(DISTINCT estado) AS distintos, CAST(min(estado) AS VARCHAR) AS minimo, CAST(max(estado) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'credito' AS columna, count(*) AS filas, count(*) - count(credito) AS nulos, count(DISTINCT credito) AS distintos, CAST(min(credito) AS VARCHAR) AS minimo, CAST(max(credito) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'saldo' AS columna, count(*) AS filas, count(*) - count(saldo) AS nulos, count(DISTINCT saldo) AS distintos, CAST(min(saldo) AS VARCHAR) AS minimo, CAST(max(saldo) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'renta' AS columna, count(*) AS filas, count(*) - count(renta) AS nulos, count(DISTINCT renta) AS distintos, CAST(min(renta) AS VARCHAR) AS minimo, CAST(max(renta) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'fecha_nacimiento' AS columna, count(*) AS filas, count(*) - count(fecha_nacimiento) AS nulos, count(DISTINCT fecha_nacimiento) AS distintos, CAST(min(fecha_nacimiento) AS VARCHAR) AS minimo, CAST(max(fecha_nacimiento) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'fecha_inscripcion' AS columna, count(*) AS filas, count(*) - count(fecha_inscripcion) AS nulos, count(DISTINCT fecha_inscripcion) AS distintos, CAST(min(fecha_inscripcion) AS VARCHAR) AS minimo, CAST(max(fecha_inscripcion) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'cod_prof_ofic' AS columna, count(*) AS filas, count(*) - count(cod_prof_ofic) AS nulos, count(DISTINCT cod_prof_ofic) AS distintos, CAST(min(cod_prof_ofic) AS VARCHAR) AS minimo, CAST(max(cod_prof_ofic) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'cod_tipo_cliente' AS columna, count(*) AS filas, count(*) - count(cod_tipo_cliente) AS nulos, count(DISTINCT cod_tipo_cliente) AS distintos, CAST(min(cod_tipo_cliente) AS VARCHAR) AS minimo, CAST(max(cod_tipo_cliente) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'nro_tarjeta' AS columna, count(*) AS filas, count(*) - count(nro_tarjeta) AS nulos, count(DISTINCT nro_tarjeta) AS distintos, CAST(min(nro_tarjeta) AS VARCHAR) AS minimo, CAST(max(nro_tarjeta) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'fecha_solic_tarjeta' AS columna, count(*) AS filas, count(*) - count(fecha_solic_tarjeta) AS nulos, count(DISTINCT fecha_solic_tarjeta) AS distintos, CAST(min(fecha_solic_tarjeta) AS VARCHAR) AS minimo, CAST(max(fecha_solic_tarjeta) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'cliente' AS tabla, 'cupo_disp_compra' AS columna, count(*) AS filas, count(*) - count(cupo_disp_compra) AS nulos, count(DISTINCT cupo_disp_compra) AS distintos, CAST(min(cupo_disp_compra) AS VARCHAR) AS minimo, CAST(max(cupo_disp_compra) AS VARCHAR) AS maximo FROM cliente
UNION ALL
SELECT 'factura' AS tabla, 'numfactura' AS columna, count(*) AS filas, count(*) - count(numfactura) AS nulos, count(DISTINCT numfactura) AS distintos, CAST(min(numfactura) AS VARCHAR) AS minimo, CAST(max(numfactura) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'rutcliente' AS columna, count(*) AS filas, count(*) - count(rutcliente) AS nulos, count(DISTINCT rutcliente) AS distintos, CAST(min(rutcliente) AS VARCHAR) AS minimo, CAST(max(rutcliente) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'rutvendedor' AS columna, count(*) AS filas, count(*) - count(rutvendedor) AS nulos, count(DISTINCT rutvendedor) AS distintos, CAST(min(rutvendedor) AS VARCHAR) AS minimo, CAST(max(rutvendedor) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'fecha' AS columna, count(*) AS filas, count(*) - count(fecha) AS nulos, count(DISTINCT fecha) AS distintos, CAST(min(fecha) AS VARCHAR) AS minimo, CAST(max(fecha) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'f_vencimiento' AS columna, count(*) AS filas, count(*) - count(f_vencimiento) AS nulos, count(DISTINCT f_vencimiento) AS distintos, CAST(min(f_vencimiento) AS VARCHAR) AS minimo, CAST(max(f_vencimiento) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'neto' AS columna, count(*) AS filas, count(*) - count(neto) AS nulos, count(DISTINCT neto) AS distintos, CAST(min(neto) AS VARCHAR) AS minimo, CAST(max(neto) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'iva' AS columna, count(*) AS filas, count(*) - count(iva) AS nulos, count(DISTINCT iva) AS distintos, CAST(min(iva) AS VARCHAR) AS minimo, CAST(max(iva) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'total' AS columna, count(*) AS filas, count(*) - count(total) AS nulos, count(DISTINCT total) AS distintos, CAST(min(total) AS VARCHAR) AS minimo, CAST(max(total) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'codbanco' AS columna, count(*) AS filas, count(*) - count(codbanco) AS nulos, count(DISTINCT codbanco) AS distintos, CAST(min(codbanco) AS VARCHAR) AS minimo, CAST(max(codbanco) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'codpago' AS columna, count(*) AS filas, count(*) - count(codpago) AS nulos, count(DISTINCT codpago) AS distintos, CAST(min(codpago) AS VARCHAR) AS minimo, CAST(max(codpago) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'num_docto_pago' AS columna, count(*) AS filas, count(*) - count(num_docto_pago) AS nulos, count(DISTINCT num_docto_pago) AS distintos, CAST(min(num_docto_pago) AS VARCHAR) AS minimo, CAST(max(num_docto_pago) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'factura' AS tabla, 'estado' AS columna, count(*) AS filas, count(*) - count(estado) AS nulos, count(DISTINCT estado) AS distintos, CAST(min(estado) AS VARCHAR) AS minimo, CAST(max(estado) AS VARCHAR) AS maximo FROM factura
UNION ALL
SELECT 'ejemplar' AS tabla, 'libroid' AS columna, count(*) AS filas, count(*) - count(libroid) AS nulos, count(DISTINCT libroid) AS distintos, CAST(min(libroid) AS VARCHAR) AS minimo, CAST(max(libroid) AS VARCHAR) AS maximo FROM ejemplar
UNION ALL
SELECT 'ejemplar' AS tabla, 'ejemplarid' AS columna, count(*) AS filas, count(*) - count(ejemplarid) AS nulos, count(DISTINCT ejemplarid) AS distintos, CAST(min(ejemplarid) AS VARCHAR) AS minimo, CAST(max(ejemplarid) AS VARCHAR) AS maximo FROM ejemplar
UNION ALL
SELECT 'ejemplar' AS tabla, 'nombre_libro' AS columna, count(*) AS filas, count(*) - count(nombre_libro) AS nulos, count(DISTINCT nombre_libro) AS distintos, CAST(min(nombre_libro) AS VARCHAR) AS minimo, CAST(max(nombre_libro) AS VARCHAR) AS maximo FROM ejemplar
UNION ALL
SELECT 'ejemplar' AS tabla, 'precio' AS columna, count(*) AS filas, count(*) - count(precio) AS nulos, count(DISTINCT precio) AS distintos, CAST(min(precio) AS VARCHAR) AS minimo, CAST(max(precio) AS VARCHAR) AS maximo FROM ejemplar
UNION ALL
SELECT 'prestamo' AS tabla, 'prestamoid' AS columna, count(*) AS filas, count(*) - count(prestamoid) AS nulos, count(DISTINCT prestamoid) AS distintos, CAST(min(prestamoid) AS VARCHAR) AS minimo, CAST(max(prestamoid) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'libroid' AS columna, count(*) AS filas, count(*) - count(libroid) AS nulos, count(DISTINCT libroid) AS distintos, CAST(min(libroid) AS VARCHAR) AS minimo, CAST(max(libroid) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'ejemplarid' AS columna, count(*) AS filas, count(*) - count(ejemplarid) AS nulos, count(DISTINCT ejemplarid) AS distintos, CAST(min(ejemplarid) AS VARCHAR) AS minimo, CAST(max(ejemplarid) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'empleadoid' AS columna, count(*) AS filas, count(*) - count(empleadoid) AS nulos, count(DISTINCT empleadoid) AS distintos, CAST(min(empleadoid) AS VARCHAR) AS minimo, CAST(max(empleadoid) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'alumnoid' AS columna, count(*) AS filas, count(*) - count(alumnoid) AS nulos, count(DISTINCT alumnoid) AS distintos, CAST(min(alumnoid) AS VARCHAR) AS minimo, CAST(max(alumnoid) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'carreraid' AS columna, count(*) AS filas, count(*) - count(carreraid) AS nulos, count(DISTINCT carreraid) AS distintos, CAST(min(carreraid) AS VARCHAR) AS minimo, CAST(max(carreraid) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'fecha_inicio' AS columna, count(*) AS filas, count(*) - count(fecha_inicio) AS nulos, count(DISTINCT fecha_inicio) AS distintos, CAST(min(fecha_inicio) AS VARCHAR) AS minimo, CAST(max(fecha_inicio) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'fecha_termino' AS columna, count(*) AS filas, count(*) - count(fecha_termino) AS nulos, count(DISTINCT fecha_termino) AS distintos, CAST(min(fecha_termino) AS VARCHAR) AS minimo, CAST(max(fecha_termino) AS VARCHAR) AS maximo FROM prestamo
UNION ALL
SELECT 'prestamo' AS tabla, 'fecha_entrega' AS columna, count(*) AS filas, count(*) - count(fecha_entrega) AS nulos, count(DISTINCT fecha_entrega) AS distintos, CAST(min(fecha_entrega) AS VARCHAR) AS minimo, CAST(max(fecha_entrega) AS VARCHAR) AS maximo FROM prestamo
