SELECT
    date,
    strftime(date, '%Y%m%d')::INTEGER AS date_key,
    year(date)::INTEGER AS year,
    'Q' || quarter(date) AS cy_quarter,
    month(date)::INTEGER AS month,
    strftime(date, '%b') AS month_name,
    day(date)::INTEGER AS day,
    week(date)::INTEGER AS week_of_year,
    (isodow(date) - 1)::INTEGER AS day_of_week,
    strftime(date, '%a') AS day_of_week_name,
    isodow(date) <= 5 AS is_weekday
FROM (
    SELECT moment::DATE AS date
    FROM generate_series(DATE '2024-04-01', DATE '2024-06-30', INTERVAL 1 DAY) days(moment)
)
