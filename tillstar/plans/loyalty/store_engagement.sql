-- uses: bronze_loyalty_events
WITH aged AS (
    SELECT store_id, event_type, (event_type = 'earn')::INT AS earn, (event_type = 'redeem')::INT AS redeem,
        (event_ts > max(event_ts) OVER () - INTERVAL 672 HOURS)::INT AS recent,
        (event_ts > max(event_ts) OVER () - INTERVAL 1344 HOURS)::INT - recent AS before
    FROM bronze_loyalty_events
)
SELECT store_id, store_name, region, format,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (earn = 1) AS earns, count(*) FILTER (redeem = 1) AS redeems,
    if(sum(earn) = 0, 0, sum(redeem) / sum(earn)) AS rr,
    if(sum(earn * recent) = 0, 0, sum(redeem * recent) / sum(earn * recent)) AS rr_recent,
    if(sum(earn * before) = 0, 0, sum(redeem * before) / sum(earn * before)) AS rr_prior,
    rr_recent - rr_prior AS rr_delta
FROM bronze_stores LEFT JOIN aged USING (store_id)
GROUP BY store_id, store_name, region, format
