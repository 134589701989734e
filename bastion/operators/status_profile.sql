WITH c AS (SELECT status_code, count(*) AS n FROM alert_log WHERE status_code IS NOT NULL GROUP BY status_code)
SELECT status_code, n,
  CAST(printf('%.3f', CAST((SELECT sum(n) FILTER (WHERE contains(status_code, '404')) FROM c) / (SELECT sum(n) FROM c) AS DOUBLE)) AS DOUBLE) AS share_404,
  CAST(printf('%.3f', CAST((SELECT sum(n) FILTER (WHERE contains(status_code, '403')) FROM c) / (SELECT sum(n) FROM c) AS DOUBLE)) AS DOUBLE) AS share_403
FROM c
