-- uses: programme_summary, store_engagement, region_engagement, segment_behaviour
FROM (SELECT 'summary' AS section, 'all' AS item, COLUMNS(lambda c: c NOT LIKE '%date%')::DOUBLE FROM programme_summary)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (section, item))))
UNION ALL
FROM (SELECT 'stores' AS section, store_id::TEXT AS item, COLUMNS('signups|earns|redeems|^rr')::DOUBLE
    FROM store_engagement)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (section, item))))
UNION ALL
FROM (SELECT 'regions' AS section, region AS item, COLUMNS(* EXCLUDE (region))::DOUBLE FROM region_engagement)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (section, item))))
UNION ALL
FROM (SELECT 'segments' AS section, segment AS item, COLUMNS(* EXCLUDE (segment))::DOUBLE FROM segment_behaviour)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (section, item))))
