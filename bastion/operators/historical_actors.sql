SELECT rank, substr(sha256(source_ip || 's41t-demo-9c'), 1, 12) AS actor_id, total, rows AS runs FROM (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, source_ip) AS INT) AS rank, source_ip, total, rows FROM (
    SELECT source_ip, CAST(sum(ip_count) AS BIGINT) AS total, count(*) AS rows FROM top_attackers GROUP BY source_ip) t) r
WHERE rank <= 20
