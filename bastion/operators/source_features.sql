SELECT source_ip, CAST(sum(ip_count) AS BIGINT) AS total_alerts, count(DISTINCT execution_id) AS runs,
  avg(CASE WHEN rank_in_execution IS NULL OR rank_in_execution = 0 THEN 10 ELSE rank_in_execution END) AS avg_rank,
  max(ip_count) AS max_single, count(DISTINCT threat_type) AS threat_kinds
FROM top_attackers WHERE source_ip IS NOT NULL GROUP BY source_ip
