WITH p AS (SELECT src_port, count(*) AS n FROM alert_log WHERE src_port IS NOT NULL GROUP BY src_port),
r AS (SELECT src_port, n, row_number() OVER (ORDER BY n DESC, src_port) AS i FROM p)
SELECT (SELECT count(*) FROM p) AS distinct_ports,
  (SELECT CAST(src_port AS INT) FROM r WHERE i = 1) AS top1, (SELECT CAST(src_port AS INT) FROM r WHERE i = 2) AS top2,
  (SELECT CAST(src_port AS INT) FROM r WHERE i = 3) AS top3,
  CAST(printf('%.3f', CAST((SELECT n FROM r WHERE i = 1) / (SELECT sum(n) FROM p) AS DOUBLE)) AS DOUBLE) AS top_share,
  CAST(printf('%.3f', CAST((SELECT sum(n) FILTER (WHERE src_port > 1024) FROM p) / (SELECT sum(n) FROM p) AS DOUBLE)) AS DOUBLE) AS high_share
WHERE (SELECT count(*) FROM p) > 0
