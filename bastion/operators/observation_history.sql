WITH cut AS (
  SELECT ids.execution_id, date_trunc('second', coalesce(o.t, s.t, e.t)) AS cutoff FROM
  (SELECT execution_id FROM ip_observations UNION SELECT execution_id FROM ip_scores UNION SELECT execution_id FROM executions) ids
  LEFT JOIN (SELECT execution_id, min(created_at) AS t FROM ip_observations GROUP BY 1) o USING (execution_id)
  LEFT JOIN (SELECT execution_id, min(created_at) AS t FROM ip_scores GROUP BY 1) s USING (execution_id)
  LEFT JOIN (SELECT execution_id, min(execution_time) AS t FROM executions GROUP BY 1) e USING (execution_id)),
cur AS (SELECT x.execution_id AS run, cut.cutoff AS as_of FROM
  (SELECT execution_id FROM executions ORDER BY execution_time DESC, execution_id DESC LIMIT 1) x JOIN cut USING (execution_id)),
prior_obs AS (SELECT o.* , cur.as_of FROM ip_observations o, cur
  WHERE o.created_at IS NOT NULL AND o.execution_id <> cur.run AND date_trunc('second', o.created_at) < cur.as_of
    AND regexp_replace(o.source_ip, '^\s+|\s+$', '', 'g') <> ''),
oh AS (SELECT source_ip, count(*) AS occurrences, count(DISTINCT execution_id) AS prior_runs,
    CAST(sum(attack_count) AS BIGINT) AS total_attacks, max(attack_count) AS max_attacks,
    count(DISTINCT CAST(created_at AS DATE)) AS days_seen, min(created_at) AS first_seen, max(created_at) AS last_seen,
    count(DISTINCT execution_id) FILTER (WHERE date_trunc('second', created_at) >= as_of - INTERVAL 7 DAY) AS recent_runs,
    any_value(as_of) AS as_of
  FROM prior_obs GROUP BY source_ip)
SELECT source_ip, occurrences, prior_runs, total_attacks, max_attacks, days_seen, first_seen, last_seen, recent_runs,
  CAST(printf('%.1f', CAST((epoch_us(as_of) - epoch_us(last_seen)) / 1e6 / 86400.0 AS DOUBLE)) AS DOUBLE) AS last_seen_days FROM oh
