WITH top AS (SELECT source_ip FROM top_attackers GROUP BY source_ip ORDER BY sum(ip_count) DESC, source_ip LIMIT 10)
SELECT score_id, source_ip, execution_id, created_at, coalesce(final_score, total_score) AS final_score, recommendation,
  row_number() OVER (PARTITION BY source_ip ORDER BY created_at NULLS FIRST, score_id) AS seq
FROM ip_scores WHERE source_ip IN (SELECT source_ip FROM top)
