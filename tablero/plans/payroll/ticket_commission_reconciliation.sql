-- Distinct tickets whose commission is missing, negative or above the ticket amount.
SELECT * FROM (
    SELECT nro_ticket, numrut_t, monto_ticket, valor_comision,
           CASE WHEN valor_comision IS NULL THEN 'SIN_COMISION'
                WHEN valor_comision < 0 THEN 'COMISION_NEGATIVA'
                WHEN valor_comision > monto_ticket THEN 'COMISION_MAYOR_MONTO' END AS problema
    FROM (SELECT DISTINCT * FROM tickets_concierto)
) WHERE problema IS NOT NULL
