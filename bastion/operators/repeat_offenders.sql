SELECT source_ip, count(*) AS appearances, count(DISTINCT execution_id) AS runs,
  max(execution_time) AS last_seen, count(*) > 3 AS repeat_attacker
FROM top_attackers GROUP BY source_ip
