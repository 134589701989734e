SELECT substr(sha256(src_ip || 's41t-demo-9c'), 1, 12) AS actor_id, src_ip FROM (SELECT DISTINCT src_ip FROM alert_log WHERE src_ip IS NOT NULL) s
