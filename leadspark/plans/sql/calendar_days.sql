-- Calendar dimension: one row per day from the first to the last CRM partition date,
-- with date parts, English day and month names, Monday week start and period starts.
WITH span AS (
    SELECT min(partition_date) AS lo, max(partition_date) AS hi
    FROM crm_raw
),
days AS (
    SELECT CAST(t.d AS DATE) AS day
    FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
    WHERE span.lo IS NOT NULL
)
SELECT
    day,
    year(day) AS year,
    quarter(day) AS quarter,
    month(day) AS month,
    dayofmonth(day) AS day_of_month,
    isodow(day) AS weekday,
    dayname(day) AS weekday_name,
    monthname(day) AS month_name,
    CAST(date_trunc('week', day) AS DATE) AS week_start,
    CAST(date_trunc('month', day) AS DATE) AS month_start,
    CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
    CAST(date_trunc('year', day) AS DATE) AS year_start,
    isodow(day) <= 5 AS is_weekday
FROM days
