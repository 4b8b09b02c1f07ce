-- Distinct tickets with the day-first text date parsed; rows with unreadable dates left out.
WITH t AS (SELECT DISTINCT * FROM tickets_concierto),
p AS (
    SELECT *, regexp_replace(fecha_ticket, '[^0-9]', '', 'g') AS digits FROM t
)
SELECT nro_ticket, fecha, monto_ticket, id_cliente, numrut_t, valor_comision, registrado_en FROM (
    SELECT *, CASE WHEN length(digits) = 8 THEN CAST(try_strptime(digits, '%d%m%Y') AS DATE) END AS fecha FROM p
) WHERE fecha IS NOT NULL
