-- uses: customer_snapshot
SELECT md5(concat(
        length(customer_id::TEXT), ':', customer_id, length(epoch_us(valid_from)::TEXT), ':', epoch_us(valid_from)
    )) AS customer_key,
    * EXCLUDE (batch_id) REPLACE (coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to),
    valid_to IS NULL AS is_current,
    'snapshot_observed' AS tier_effective_source, 'unknown_between_dbt_runs' AS tier_effective_precision
FROM customer_snapshot
UNION ALL
SELECT unnest(['-1', '-2']), NULL, NULL, NULL, NULL, TIMESTAMPTZ '1900-01-01 00:00:00+00',
    TIMESTAMPTZ '9999-12-31 00:00:00+00', true, 'standard_member', 'not_applicable'
