SELECT
    i + 1 AS account_id,
    printf('ACCT-%010d', i + 1) AS account_number,
    ['INSTITUTIONAL', 'RETAIL', 'PENSION', 'ENDOWMENT'][i % 4 + 1] AS account_type,
    ['ACTIVE', 'ACTIVE', 'DORMANT'][i % 3 + 1] AS status
FROM (SELECT unnest(range(count(DISTINCT account_id))) AS i FROM positions)
