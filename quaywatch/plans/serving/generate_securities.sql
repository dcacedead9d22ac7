SELECT
    i + 1 AS security_id,
    printf('SEC-%08d', i + 1) AS cusip,
    'Security ' || (i + 1) AS security_name,
    ['EQUITY', 'FIXED_INCOME', 'ALTERNATIVES', 'CASH', 'DERIVATIVES'][i % 5 + 1] AS asset_class,
    [
        'TECHNOLOGY', 'HEALTHCARE', 'FINANCIALS', 'ENERGY', 'CONSUMER', 'INDUSTRIALS', 'UTILITIES', 'REAL_ESTATE',
        'MATERIALS', 'TELECOM', 'STAPLES'
    ][i % 11 + 1] AS sector,
    ['USD', 'EUR', 'GBP'][i % 3 + 1] AS currency
FROM (SELECT unnest(range(count(*))) AS i FROM securities)
