SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS date,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
    isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d)::INT AS day_of_week,
    dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(used_at)::DATE, max(used_at)::DATE, INTERVAL 1 DAY)) AS d FROM feature_usage)
