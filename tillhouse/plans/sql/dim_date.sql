-- Each observed invoice day once, the null day first.
SELECT row_number() OVER (ORDER BY date NULLS FIRST) AS date_key, date,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    (dayofweek(date) + 1)::INT AS day_of_week, week(date)::INT AS week_of_year, quarter(date)::INT AS quarter,
    true AS is_current, TIMESTAMPTZ '2021-02-02 00:00:00+00' AS start_date, NULL::TIMESTAMPTZ AS end_date
FROM (SELECT DISTINCT day AS date FROM ${dated_lines})
