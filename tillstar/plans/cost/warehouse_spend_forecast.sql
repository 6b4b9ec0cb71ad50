-- uses: warehouse_credits_daily
WITH daily AS (SELECT *, usage_date - DATE '2026-08-26' AS day FROM warehouse_credits_daily),
actuals AS (
    SELECT warehouse_name,
        ifnull(sum(credits_used) FILTER (usage_date BETWEEN '2026-10-01' AND '2026-10-20'), 0)::DOUBLE AS before_today,
        ifnull(sum(credits_used) FILTER (usage_date >= '2026-10-01'), 0)::DOUBLE AS month_to_date
    FROM daily
    GROUP BY warehouse_name
    HAVING bool_or(day BETWEEN 0 AND 55)
),
lines AS (
    SELECT warehouse_name, regr_slope(ifnull(credits_used, 0), day) AS slope,
        regr_intercept(ifnull(credits_used, 0), day) AS intercept
    FROM (SELECT warehouse_name, unnest(range(56)) AS day FROM actuals) LEFT JOIN daily USING (warehouse_name, day)
    GROUP BY warehouse_name
)
SELECT warehouse_name, slope AS slope_per_day,
    before_today + list_sum([greatest(intercept + slope * d, 0) FOR d IN range(56, 67)]) AS trend_forecast_credits,
    month_to_date / 21 * 31 AS run_rate_forecast_credits
FROM actuals JOIN lines USING (warehouse_name)
