-- Each worker's marital status valid at 2026-06-30: latest start wins, ties to the larger code.
WITH v AS (
    SELECT * FROM est_civil
    WHERE fecini_estcivil <= DATE '2026-06-30' AND (fecter_estcivil IS NULL OR fecter_estcivil > DATE '2026-06-30')
),
ranked AS (
    SELECT numrut_t, id_estcivil_est,
           row_number() OVER (PARTITION BY numrut_t ORDER BY fecini_estcivil DESC, id_estcivil_est DESC) AS rn
    FROM v
)
SELECT w.numrut, r.id_estcivil_est, trim(e.descripcion) AS estado, CAST(coalesce(b.n, 0) AS BIGINT) AS n_vigentes
FROM trabajador w
LEFT JOIN (SELECT numrut_t, count(*) AS n FROM v GROUP BY numrut_t) b ON b.numrut_t = w.numrut
LEFT JOIN ranked r ON r.numrut_t = w.numrut AND r.rn = 1
LEFT JOIN referencia e ON e.dominio = 'estado_civil' AND e.codigo = r.id_estcivil_est
