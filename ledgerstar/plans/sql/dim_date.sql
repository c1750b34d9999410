WITH days AS (SELECT DATE '2013-01-01' + n::INT AS day FROM range(5113) AS offsets(n))
SELECT day AS calendar_date,
    year(day)::SMALLINT AS calendar_year,
    quarter(day)::TINYINT AS quarter_number,
    month(day)::TINYINT AS month_number,
    monthname(day) AS month_name,
    format('{} Q{}', year(day), quarter(day)) AS year_quarter,
    replace(year_quarter, ' Q', '')::INT AS year_quarter_sort,
    left(day::VARCHAR, 7) AS year_month,
    replace(year_month, '-', '')::INT AS year_month_sort,
    max(day) OVER (PARTITION BY year(day), month(day)) AS month_end_date,
    max(day) OVER (PARTITION BY year(day), quarter(day)) AS quarter_end_date,
    month(day) <> month(day + 1) AS is_month_end,
    quarter(day) <> quarter(day + 1) AS is_quarter_end
FROM days
