SELECT n, first_time, last_time,
  CAST(printf('%.1f', CAST((epoch_us(last_time) - epoch_us(first_time)) / 1e6 / 3600.0 AS DOUBLE)) AS DOUBLE) AS span_hours, CAST(printf('%.0f', CAST((epoch_us(last_time) - epoch_us(first_time)) / 1e6 / 60.0 AS DOUBLE)) AS DOUBLE) AS span_minutes,
  CAST(printf('%.1f', CAST(n / greatest((epoch_us(last_time) - epoch_us(first_time)) / 1e6 / 3600.0, 0.1) AS DOUBLE)) AS DOUBLE) AS rate_per_hour,
  CASE WHEN (epoch_us(last_time) - epoch_us(first_time)) / 1e6 / 3600.0 > 24 THEN 'over_24h' WHEN (epoch_us(last_time) - epoch_us(first_time)) / 1e6 / 3600.0 > 6 THEN 'over_6h'
       WHEN (epoch_us(last_time) - epoch_us(first_time)) / 1e6 / 3600.0 > 1 THEN 'over_1h' ELSE 'under_1h' END AS band
FROM (SELECT count(time) AS n, min(time) AS first_time, max(time) AS last_time FROM alert_log) s WHERE n >= 2
