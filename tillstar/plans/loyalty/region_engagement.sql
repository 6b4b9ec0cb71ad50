-- uses: store_engagement
SELECT region, sum(signups)::BIGINT AS signups, if(sum(earns) = 0, 0, sum(redeems) / sum(earns)) AS rr
FROM store_engagement
GROUP BY region
HAVING sum(signups) > 0
