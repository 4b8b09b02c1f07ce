-- Every stored job row of company 1 ending in 2025.
SELECT id_profesional, cod_empresa, honorario, inicio_asesoria, fin_asesoria, registrado_en
FROM asesoria
WHERE cod_empresa = 1 AND fin_asesoria >= DATE '2025-01-01' AND fin_asesoria < DATE '2026-01-01'
