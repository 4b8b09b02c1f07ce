-- Cashiers (worker type CAJERO) with their distinct tickets, sales above 50,000.
WITH tickets AS (SELECT DISTINCT * FROM tickets_concierto),
per_seller AS (
    SELECT numrut_t, count(*) AS n, sum(monto_ticket) AS ventas,
           sum(coalesce(valor_comision, 0)) AS comision
    FROM tickets GROUP BY numrut_t
),
cashiers AS (
    SELECT w.* FROM trabajador w
    WHERE w.id_categoria_t IN (SELECT codigo FROM referencia
                               WHERE dominio = 'tipo_trabajador' AND upper(trim(descripcion)) = 'CAJERO')
)
SELECT c.numrut,
       upper(concat_ws(' ', nullif(trim(c.nombre), ''), nullif(trim(c.appaterno), ''), nullif(trim(c.apmaterno), ''))) AS nombre,
       p.n::BIGINT AS nro_tickets, p.ventas::BIGINT AS total_ventas, p.comision::BIGINT AS total_comision
FROM cashiers c JOIN per_seller p ON p.numrut_t = c.numrut
WHERE p.ventas > 50000
