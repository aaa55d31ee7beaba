-- The published segment of each of the 125 score triples: the first rule whose pattern fits the three digits.
WITH rules (place, pattern, segment) AS (
    VALUES
        (1, '[4-5][4-5][4-5]', 'Champions'),
        (2, '[3-5][4-5][1-5]', 'Loyal customers'),
        (3, '[3-5][2-3][2-5]', 'Potential Loyalists'),
        (4, '[4-5][1-2][1-5]', 'New customers'),
        (5, '[3-5][1-2][1-2]', 'Promising'),
        (6, '[2-3][2-3][2-5]', 'Need Attention'),
        (7, '[1-2][1-5][4-5]', 'Long time big buy'),
        (8, '[3-5][1-5][1-2]', 'Small basket size'),
        (9, '[1-2][1-2][1-5]', 'At risk'),
        (10, '[1-5][1-5][1-5]', 'Others')
)
SELECT n // 100 AS r_score, n // 10 % 10 AS f_score, n % 10 AS m_score, arg_min(segment, place) AS segment
FROM range(111, 556) numbers (n)
JOIN rules ON regexp_full_match(n::VARCHAR, pattern)
GROUP BY n
