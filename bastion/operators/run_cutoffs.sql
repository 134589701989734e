WITH ids AS (SELECT execution_id FROM ip_observations UNION SELECT execution_id FROM ip_scores UNION SELECT execution_id FROM executions)
SELECT ids.execution_id, date_trunc('second', coalesce(o.t, s.t, e.t)) AS cutoff FROM ids
LEFT JOIN (SELECT execution_id, min(created_at) AS t FROM ip_observations GROUP BY 1) o USING (execution_id)
LEFT JOIN (SELECT execution_id, min(created_at) AS t FROM ip_scores GROUP BY 1) s USING (execution_id)
LEFT JOIN (SELECT execution_id, min(execution_time) AS t FROM executions GROUP BY 1) e USING (execution_id)
