SELECT CAST(hour AS INT) AS hour, n, row_number() OVER (ORDER BY n DESC, hour) = 1 AS is_peak FROM (
  SELECT hour(time) AS hour, count(*) AS n FROM alert_log WHERE time IS NOT NULL GROUP BY 1) h
WHERE (SELECT count(time) FROM alert_log) >= 2
