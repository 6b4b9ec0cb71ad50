-- uses: budget_status, warehouse_credits_daily, query_cost_by_user, open_findings, login_activity_daily
-- uses: admin_role_holders, batch_manifests, layer_volumes, current_release, contract_rejections, dataset_freshness
WITH reports(report_name, row_count) AS (
    SELECT 'budget_status', count(*) FROM budget_status
    UNION ALL SELECT 'warehouse_credits_daily', count(*) FROM warehouse_credits_daily
    UNION ALL SELECT 'query_cost_by_user', count(*) FROM query_cost_by_user
    UNION ALL SELECT 'open_findings', count(*) FROM open_findings
    UNION ALL SELECT 'login_activity_daily', count(*) FROM login_activity_daily
    UNION ALL SELECT 'admin_role_holders', count(*) FROM admin_role_holders
    UNION ALL SELECT 'batch_manifests', count(*) FROM batch_manifests
    UNION ALL SELECT 'layer_volumes', count(*) FROM layer_volumes
    UNION ALL SELECT 'current_release', count(*) FROM current_release
    UNION ALL SELECT 'contract_rejections', count(*) FROM contract_rejections
    UNION ALL SELECT 'dataset_freshness', count(*) FROM dataset_freshness
)
SELECT *, TIMESTAMPTZ '2026-10-21 07:00:00+00' AS published_at FROM reports
