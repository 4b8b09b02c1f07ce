-- Companies whose upper-cased name contains BANCO.
SELECT cod_empresa, nombre_empresa, cod_sector FROM empresa WHERE contains(upper(nombre_empresa), 'BANCO')
