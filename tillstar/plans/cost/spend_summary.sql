-- uses: warehouse_credits_daily
SELECT min(usage_date) AS period_start, max(usage_date) AS period_end, 2.85::DECIMAL(10, 2) AS credit_rate,
    ifnull(sum(credits_used), 0)::DECIMAL(28, 6) AS total_credits, total_credits::DOUBLE * credit_rate AS total_usd,
    ifnull(sum(credits_used) FILTER (usage_date >= DATE '2026-10-01'), 0)::DECIMAL(28, 6) AS mtd_credits,
    mtd_credits::DOUBLE * credit_rate AS mtd_usd,
    mtd_credits::DOUBLE / 21 * 31 AS forecast_credits, forecast_credits * credit_rate AS forecast_usd
FROM warehouse_credits_daily
