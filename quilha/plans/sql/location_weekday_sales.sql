-- Weekday averages of every store location over its own calendar.
WITH daily AS (
    SELECT location_id, CAST(created_at AS DATE) AS day, sum(total) AS sales
    FROM store_orders WHERE channel = 'pos' AND location_id IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT location_id, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY 1
), filled AS (
    SELECT location_id, dayofweek(day) AS weekday, coalesce(sales, 0) AS value FROM calendar LEFT JOIN daily USING (location_id, day)
), totals AS (
    SELECT location_id, weekday, CAST(sum(value) * 100 AS HUGEINT) AS cents, count(*) AS days, count(*) FILTER (WHERE value = 0) AS zero_days
    FROM filled GROUP BY 1, 2
)
SELECT location_id, CAST(weekday AS INTEGER) AS weekday,
       (['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'])[weekday + 1] AS weekday_name,
       CAST(CAST(sign(cents) * ((abs(cents) * 2 + days) // (2 * days)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(28, 2)) AS avg_sales,
       days, zero_days
FROM totals
