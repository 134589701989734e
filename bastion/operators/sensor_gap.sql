WITH active AS (
  SELECT sensor, date_trunc('hour', time) AS hour, count(*) AS n FROM sensor_alerts
  WHERE sensor IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT sensor, hour + to_days(CAST(7 * w AS INTEGER)) AS hour, count(*) AS weeks, sum(n) / 4.0 AS usual_alerts
  FROM active, range(1, 5) r(w) GROUP BY sensor, hour + to_days(CAST(7 * w AS INTEGER)))
SELECT sensor, hour, weeks, usual_alerts FROM usual ANTI JOIN active USING (sensor, hour)
WHERE weeks >= 3 AND hour < (SELECT CAST(max(ingest_time) AS DATE) FROM sensor_alerts)
