WITH scored AS (
  SELECT CAST(e.execution_time AS DATE) AS day, s.source_ip,
         coalesce(s.is_recommended, s.recommendation IN ('立即封禁', '建议封禁', '持续监控'), false) AS listed
  FROM ip_scores s JOIN executions e USING (execution_id)),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM (SELECT DISTINCT day FROM scored)),
sources AS (SELECT DISTINCT source_ip FROM scored WHERE source_ip IS NOT NULL AND listed),
grid AS (
  SELECT d.day, d.i, s.source_ip, EXISTS (SELECT 1 FROM scored x WHERE x.day = d.day AND x.source_ip = s.source_ip AND x.listed) AS listed
  FROM days d CROSS JOIN sources s),
turns AS (SELECT *, coalesce(lag(listed) OVER (PARTITION BY source_ip ORDER BY i), false) AS before FROM grid)
SELECT day, source_ip, CASE WHEN listed THEN 'added' ELSE 'removed' END AS change, times_added
FROM (SELECT *, count(*) FILTER (listed AND NOT before) OVER (PARTITION BY source_ip ORDER BY i) AS times_added FROM turns)
WHERE listed <> before
