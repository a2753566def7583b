-- Units no account line reaches, with their condominium's name.
WITH u AS (
    SELECT DISTINCT IDCond, NumLoja FROM lojas WHERE IDCond IS NOT NULL AND NumLoja IS NOT NULL
)
SELECT u.IDCond, u.NumLoja, c.Resumo
FROM u
LEFT JOIN condominios c ON c.IDCond = u.IDCond
WHERE NOT EXISTS (SELECT 1 FROM contas a WHERE a.IDCond = u.IDCond AND a.NumLoja = u.NumLoja)
