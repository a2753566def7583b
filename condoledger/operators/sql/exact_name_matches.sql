-- Every (active key, condominium) whose lower-cased, right-trimmed name equals the key.
WITH ck AS (
    SELECT lower(trim(Condominio)) AS report_key,
           coalesce(lower(trim(Ativo)) IN ('true', '1', '1.0'), false) AS is_on
    FROM control_list
    WHERE Condominio IS NOT NULL
), active AS (
    SELECT report_key FROM ck WHERE report_key <> '' GROUP BY report_key HAVING bool_or(is_on)
)
SELECT a.report_key, c.IDCond, c.Resumo
FROM condominios c
JOIN active a ON lower(rtrim(c.Resumo)) = a.report_key
