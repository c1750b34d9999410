WITH observations AS (
    SELECT n.bank_code, cash_rate_target_pct::DOUBLE AS x,
        100 * (((n.loans_million - o.loans_million) * 10000)::HUGEINT / (o.loans_million * 10000)::HUGEINT) AS y
    FROM fact_bank_monthly n
    JOIN fact_macro_monthly USING (report_date)
    JOIN fact_bank_monthly o ON o.bank_code = n.bank_code AND o.report_date = n.report_date - day(n.report_date)::INT
    WHERE n.loans_million > 0 AND o.loans_million > 0
), fits AS (
    SELECT bank_code, covar_pop(x, y) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS intercept,
        if(count(DISTINCT y) > 1, corr(x, y) ^ 2, NULL) AS r_squared
    FROM observations
    GROUP BY bank_code
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT * FROM (SELECT bank_code, count(*) AS observations FROM observations GROUP BY ALL)
LEFT JOIN fits USING (bank_code)
