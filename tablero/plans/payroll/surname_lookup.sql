-- Workers whose second surname is exactly 'Araya', plus those whose first surname is 'muñoz' in any case.
SELECT 'materno' AS via, numrut, appaterno, apmaterno, nombre, sueldo_base FROM trabajador WHERE apmaterno = 'Araya'
UNION ALL
SELECT 'paterno' AS via, numrut, appaterno, apmaterno, nombre, sueldo_base FROM trabajador WHERE upper(appaterno) = upper('muñoz')
