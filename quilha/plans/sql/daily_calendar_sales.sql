-- Gap-free daily store-sales series between the first and last store-sale date.
WITH store AS (
    SELECT CAST(created_at AS DATE) AS d, total FROM store_orders WHERE channel = 'pos'
), daily AS (
    SELECT d, SUM(total) AS v, COUNT(*) AS n FROM store GROUP BY d
), bounds AS (
    SELECT MIN(d) AS lo, MAX(d) AS hi FROM store
), cal AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM bounds WHERE lo IS NOT NULL
)
SELECT cal.d AS sale_date,
       CAST(dayofweek(cal.d) AS INTEGER) AS weekday,
       CAST(COALESCE(daily.v, 0) AS DECIMAL(28, 2)) AS value,
       CAST(COALESCE(daily.n, 0) AS BIGINT) AS orders
FROM cal LEFT JOIN daily ON cal.d = daily.d
