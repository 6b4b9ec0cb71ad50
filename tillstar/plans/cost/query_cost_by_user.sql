-- uses: queries_by_grain
SELECT grain, warehouse_name, user_name, day AS usage_date, count(*) AS query_count,
    sum(credits_attributed_compute)::DECIMAL(28, 6) AS credits_attributed,
    sum(credits_used_query_acceleration)::DECIMAL(28, 6) AS credits_query_acceleration
FROM queries_by_grain
WHERE credits_attributed_compute IS NOT NULL
GROUP BY ALL
