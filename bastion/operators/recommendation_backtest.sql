WITH runs AS (SELECT execution_id, CAST(min(execution_time) AS DATE) AS day FROM executions GROUP BY execution_id),
judged AS (
  SELECT s.source_ip, r.day, trim(coalesce(s.recommendation, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tier
  FROM ip_scores s JOIN runs r USING (execution_id)
  WHERE r.day <= (SELECT max(day) FROM runs) - 7),
seen AS (SELECT DISTINCT o.source_ip, r.day FROM ip_observations o JOIN runs r USING (execution_id)),
marked AS (
  SELECT tier, EXISTS (SELECT 1 FROM seen WHERE seen.source_ip = judged.source_ip
                       AND seen.day BETWEEN judged.day + 1 AND judged.day + 7) AS returned
  FROM judged)
SELECT tier, count(*) AS scored, count_if(returned) AS returned, count_if(returned) / count(*) AS return_rate
FROM marked GROUP BY tier
