-- uses: batch_check_ledger, current_release, sound_build_outcomes
WITH ledger AS (
    SELECT invocation_id, run_started_at, test_name, status, failures FROM batch_check_ledger
    UNION ALL
    SELECT 'daily_build', TIMESTAMPTZ '2026-10-21 07:00:00+00', test_name, if(failures = 0, 'pass', 'fail'), failures
    FROM sound_build_outcomes
),
tests AS (SELECT DISTINCT ON (test_name) * FROM ledger ORDER BY run_started_at DESC, invocation_id DESC),
lines AS (
    SELECT 'tests' AS section, row_number() OVER (ORDER BY status = 'pass', test_name) AS position, test_name AS item,
        run_started_at AS happened_at, status, failures
    FROM tests
    UNION ALL BY NAME
    SELECT 'runs' AS section, row_number() OVER (ORDER BY max(run_started_at) DESC, invocation_id DESC) AS position,
        invocation_id AS item, max(run_started_at) AS happened_at, count(*) AS test_count,
        count(*) FILTER (status <> 'pass') AS fail_count
    FROM ledger GROUP BY invocation_id QUALIFY position <= 20
    UNION ALL BY NAME
    SELECT 'summary' AS section, 1 AS position, max(run_started_at) AS happened_at, count(*) AS test_count,
        count(*) FILTER (status <> 'pass') AS fail_count,
        (SELECT count(DISTINCT invocation_id) FROM ledger) AS run_count
    FROM tests
    UNION ALL BY NAME
    SELECT 'release' AS section, 1 AS position, latest_batch_id AS item, latest_batch_landed_at AS happened_at
    FROM current_release
)
SELECT * REPLACE (position::INTEGER AS position) FROM lines
