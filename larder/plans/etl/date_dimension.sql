-- The reporting calendar. Week 1 starts on the Monday of the week that holds 4 January.
SELECT strftime(date, '%Y%m%d')::int AS date_id,
       date,
       day(date)::int AS day,
       month(date)::int AS month,
       monthname(date) AS month_name,
       quarter(date)::int AS quarter,
       year(date)::int AS year,
       floor((date - date_trunc('week', make_date(year(date), 1, 4))::date) / 7)::int + 1 AS week,
       dayofweek(date)::int + 1 AS day_of_week,
       dayname(date) AS day_name
FROM (SELECT range::date AS date FROM range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 DAY))
