-- Companies 1 to 50 moved to sector 1; the others keep their sector.
SELECT cod_empresa, cod_sector AS cod_sector_anterior,
       CAST(CASE WHEN cod_empresa BETWEEN 1 AND 50 THEN 1 ELSE cod_sector END AS INT) AS cod_sector
FROM empresa
