-- The stored fact and the sold lines, which reuse open keys and get new ones for unknown members.
WITH sold AS ${sold_lines},
stored AS ${stored_versions},
open AS (SELECT dimension, member, max(surrogate_key) AS key FROM stored WHERE is_current GROUP BY ALL),
used AS (
    SELECT 'customer' AS dimension, customer_id::VARCHAR AS member, customer_id AS number FROM sold
    UNION SELECT 'product', stock_code, 0 FROM sold
    UNION SELECT 'country', country, 0 FROM sold
    UNION SELECT 'date', day::VARCHAR, 0 FROM sold
),
keys AS (
    FROM open
    UNION ALL
    SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY number, member)
        + (SELECT coalesce(max(surrogate_key), 0) FROM stored WHERE dimension = used.dimension)
    FROM used ANTI JOIN open USING (dimension, member)
    WHERE member IS NOT NULL
)
FROM prior_fact
UNION ALL
SELECT (SELECT coalesce(max(transaction_key), 0) FROM prior_fact) + row_number() OVER (
        ORDER BY invoice, customer_id NULLS FIRST, stock_code NULLS FIRST, country NULLS FIRST, day NULLS FIRST,
            quantity NULLS FIRST, price NULLS FIRST
    ),
    c.key, p.key, n.key, d.key, invoice, quantity, price, revenue::DECIMAL(18, 4), day
FROM sold
LEFT JOIN keys c ON c.dimension = 'customer' AND c.member = customer_id::VARCHAR
LEFT JOIN keys p ON p.dimension = 'product' AND p.member = stock_code
LEFT JOIN keys n ON n.dimension = 'country' AND n.member = country
LEFT JOIN keys d ON d.dimension = 'date' AND d.member = day::VARCHAR
