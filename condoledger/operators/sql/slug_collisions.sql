-- Active keys whose output slug is shared with another distinct active key.
WITH ck AS (
    SELECT lower(trim(Condominio)) AS report_key,
           coalesce(lower(trim(Ativo)) IN ('true', '1', '1.0'), false) AS is_on
    FROM control_list
    WHERE Condominio IS NOT NULL
), active AS (
    SELECT report_key, replace(report_key, ' ', '_') AS report_slug
    FROM ck WHERE report_key <> '' GROUP BY report_key HAVING bool_or(is_on)
), per_slug AS (
    SELECT report_slug, CAST(count(*) AS BIGINT) AS keys FROM active GROUP BY report_slug
)
SELECT a.report_slug, a.report_key, p.keys
FROM active a JOIN per_slug p USING (report_slug)
WHERE p.keys > 1
