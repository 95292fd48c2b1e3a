WITH days AS (
  SELECT CAST(d AS DATE) AS date_id FROM range(DATE '2025-01-01', DATE '2025-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), r AS (
  SELECT process_date AS date_id, count(*) AS runs, count(*) FILTER (WHERE status = 'success') AS successes,
    arg_max(status, (started_at, run_id)) AS last_status,
    max(started_at) FILTER (WHERE status = 'success') AS last_success_at
  FROM load_runs GROUP BY 1)
SELECT d.date_id, coalesce(r.runs, 0) AS runs, coalesce(r.successes, 0) AS successes, r.last_status, r.last_success_at,
  CASE WHEN coalesce(r.successes, 0) > 0 THEN 'none' WHEN coalesce(r.runs, 0) > 0 THEN 'retry' ELSE 'backfill' END AS action
FROM days d LEFT JOIN r ON r.date_id = d.date_id
