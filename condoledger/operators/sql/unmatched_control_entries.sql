-- Active keys contained in no lower-cased condominium name.
WITH ck AS (
    SELECT lower(trim(Condominio)) AS report_key,
           coalesce(lower(trim(Ativo)) IN ('true', '1', '1.0'), false) AS is_on
    FROM control_list
    WHERE Condominio IS NOT NULL
), keys AS (
    SELECT report_key, count(*) AS entries FROM ck WHERE report_key <> '' GROUP BY report_key HAVING bool_or(is_on)
)
SELECT k.report_key, CAST(k.entries AS BIGINT) AS entries
FROM keys k
WHERE NOT EXISTS (
    SELECT 1 FROM condominios c
    WHERE c.Resumo IS NOT NULL
      AND lower(c.Resumo) LIKE '%' || replace(k.report_key, '\', '\\') || '%' ESCAPE '\'
)
