WITH m AS (SELECT substr(sha256(src_ip || 's41t-demo-9c'), 1, 12) AS actor_id, min(src_ip) AS src_ip
  FROM (SELECT DISTINCT src_ip FROM alert_log WHERE src_ip IS NOT NULL) s GROUP BY 1)
SELECT verdict_no, coalesce(m.src_ip, 'unknown(' || v.actor_id || ')') AS ip, coalesce(reason, '') AS reason,
  coalesce(risk, 'medium') AS risk, coalesce(confidence, 0.0) AS confidence
FROM actor_verdicts v LEFT JOIN m USING (actor_id) WHERE v.actor_id IS NOT NULL
