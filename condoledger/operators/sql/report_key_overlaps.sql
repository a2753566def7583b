-- Condominiums selected by two or more distinct active keys (substring selection).
WITH ck AS (
    SELECT lower(trim(Condominio)) AS report_key,
           coalesce(lower(trim(Ativo)) IN ('true', '1', '1.0'), false) AS is_on
    FROM control_list
    WHERE Condominio IS NOT NULL
), active AS (
    SELECT report_key FROM ck WHERE report_key <> '' GROUP BY report_key HAVING bool_or(is_on)
), matches AS (
    SELECT DISTINCT a.report_key, c.IDCond, c.Resumo
    FROM condominios c
    JOIN active a
      ON c.Resumo IS NOT NULL
     AND lower(c.Resumo) LIKE '%' || replace(a.report_key, '\', '\\') || '%' ESCAPE '\'
)
SELECT IDCond, Resumo, CAST(count(*) AS BIGINT) AS keys,
       list_sort(list(report_key)) AS report_keys
FROM matches
GROUP BY IDCond, Resumo
HAVING count(*) >= 2
