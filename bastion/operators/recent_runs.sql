SELECT CAST(row_number() OVER (ORDER BY run_time DESC, execution_id DESC) AS INT) AS rank, execution_id, run_time, source_file FROM (
  SELECT execution_id, min(execution_time) AS run_time, min(source_file) AS source_file FROM top_attackers GROUP BY execution_id) r
QUALIFY rank <= 10
