SELECT count(*) AS n_gaps, CAST(printf('%.2f', CAST(avg(gap) AS DOUBLE)) AS DOUBLE) AS mean_gap_s, CAST(printf('%.2f', CAST(min(gap) AS DOUBLE)) AS DOUBLE) AS min_gap_s,
  count(*) FILTER (WHERE gap < 1) AS bursts,
  CASE WHEN avg(gap) < 1 AND count(*) FILTER (WHERE gap < 1) > (count(*) + 1) / 2.0 THEN 'high'
       WHEN avg(gap) < 60 THEN 'semi' ELSE 'manual' END AS automation
FROM (SELECT (epoch_us(time) - epoch_us(lag(time) OVER (ORDER BY time, row_ord))) / 1e6 AS gap
      FROM alert_log WHERE time IS NOT NULL) g WHERE gap IS NOT NULL HAVING count(*) >= 1
