SELECT CAST(row_number() OVER (ORDER BY total DESC, source_ip) AS INT) AS rank, source_ip, total, rows, ever_blocked FROM (
  SELECT source_ip, CAST(sum(ip_count) AS BIGINT) AS total, count(*) AS rows, coalesce(bool_or(real_block), false) AS ever_blocked
  FROM top_attackers GROUP BY source_ip) t
QUALIFY rank <= 100
