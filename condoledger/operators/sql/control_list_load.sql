-- Normalised control-list keys: trimmed, lower-cased, with active flag, row count and slug.
WITH ck AS (
    SELECT lower(trim(Condominio)) AS report_key,
           coalesce(lower(trim(Ativo)) IN ('true', '1', '1.0'), false) AS is_on
    FROM control_list
    WHERE Condominio IS NOT NULL
)
SELECT report_key,
       bool_or(is_on) AS active,
       CAST(count(*) AS BIGINT) AS entries,
       replace(report_key, ' ', '_') AS report_slug
FROM ck
WHERE report_key <> ''
GROUP BY report_key
