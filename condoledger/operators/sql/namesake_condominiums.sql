-- Names shared by two or more condominiums after lower-casing and trimming spaces.
SELECT lower(trim(Resumo)) AS name_key,
       CAST(count(DISTINCT IDCond) AS BIGINT) AS condominiums,
       CAST(count(DISTINCT Resumo) AS BIGINT) AS spellings,
       min(IDCond) AS min_id, max(IDCond) AS max_id
FROM condominios
WHERE Resumo IS NOT NULL
GROUP BY name_key
HAVING count(DISTINCT IDCond) >= 2
