SELECT entry_id, execution_id, execution_time FROM top_attackers
WHERE execution_time >= TIMESTAMP '2026-03-29 00:00:00' - INTERVAL 30 DAY
