SELECT entry_id, source_ip, ip_count, rank_in_execution, real_block FROM top_attackers
WHERE execution_id = (SELECT execution_id FROM top_attackers ORDER BY execution_time DESC, execution_id DESC LIMIT 1)
