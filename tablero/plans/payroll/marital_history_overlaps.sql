-- Workers with overlapping half-open status periods or more than one open period.
WITH p AS (SELECT row_number() OVER () AS rid, * FROM est_civil),
real AS (SELECT * FROM p WHERE fecter_estcivil IS NULL OR fecter_estcivil > fecini_estcivil),
pairs AS (
    SELECT a.numrut_t, count(*) AS n
    FROM real a JOIN real b ON a.numrut_t = b.numrut_t AND a.rid < b.rid
     AND a.fecini_estcivil < coalesce(b.fecter_estcivil, DATE '9999-12-31')
     AND b.fecini_estcivil < coalesce(a.fecter_estcivil, DATE '9999-12-31')
    GROUP BY a.numrut_t
),
per AS (SELECT numrut_t, count(*) AS n_periodos, count(CASE WHEN fecter_estcivil IS NULL THEN 1 END) AS n_abiertos
        FROM est_civil GROUP BY numrut_t)
SELECT per.numrut_t, per.n_periodos, per.n_abiertos, CAST(coalesce(pairs.n, 0) AS BIGINT) AS n_solapes
FROM per LEFT JOIN pairs ON pairs.numrut_t = per.numrut_t
WHERE coalesce(pairs.n, 0) > 0 OR per.n_abiertos > 1
