-- uses: land_daily_feed_once
-- The rows that daily_land_and_build adds to staging before it builds.
SELECT r.*
FROM extract_rows r
SEMI JOIN land_daily_feed_once d ON d.batch_id = r.batch_id AND d.received_at = r.ingested_at AND d.status = 'LANDED'
