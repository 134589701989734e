WITH f AS (SELECT source_ip, sum(ip_count) AS total_alerts, count(DISTINCT execution_id) AS runs
  FROM top_attackers WHERE source_ip IS NOT NULL GROUP BY source_ip),
l AS (SELECT *, CAST(total_alerts > 500 OR runs >= 3 OR (total_alerts > 200 AND runs >= 2) AS INT) AS p,
             CAST(total_alerts > 200 OR runs >= 2 AS INT) AS fb FROM f),
u AS (SELECT sum(p) < 3 OR count(*) FILTER (WHERE p = 0) = 0 AS use_fb FROM l)
SELECT source_ip, CASE WHEN use_fb THEN fb ELSE p END AS label, CASE WHEN use_fb THEN 'fallback' ELSE 'primary' END AS rule FROM l, u
