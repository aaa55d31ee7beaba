-- Every line with its stock code, description and country in their most common spelling.
WITH counts AS (
    SELECT name, spelling, count(*) AS lines
    FROM (UNPIVOT invoice_lines ON stock_code, description, country INTO NAME name VALUE spelling)
    GROUP BY ALL
),
standards AS (
    SELECT name, spelling,
        first(spelling) OVER (
            PARTITION BY name, nfc_normalize(lower(trim(spelling, ' '))) ORDER BY lines DESC, spelling
        ) AS standard
    FROM counts
)
SELECT l.* REPLACE (s.standard AS stock_code, d.standard AS description, c.standard AS country),
    coalesce(s.standard <> l.stock_code OR d.standard <> l.description OR c.standard <> l.country, false) AS changed
FROM invoice_lines l
LEFT JOIN standards s ON s.name = 'stock_code' AND s.spelling = l.stock_code
LEFT JOIN standards d ON d.name = 'description' AND d.spelling = l.description
LEFT JOIN standards c ON c.name = 'country' AND c.spelling = l.country
