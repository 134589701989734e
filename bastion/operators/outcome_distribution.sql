SELECT outcome, count(*) AS n,
  CAST(printf('%.4f', CAST(count(*) / (SELECT count(*) FROM alert_log) AS DOUBLE)) AS DOUBLE) AS share
FROM (SELECT CASE WHEN t IS NULL OR t = '' OR t IN ('~', '-', 'null', 'None', 'nan') THEN '未知' WHEN (contains(lower(t), 'blocked') OR contains(lower(t), '阻断') OR contains(lower(t), '拒绝')) THEN '已阻断' WHEN (contains(lower(t), '成功') OR contains(lower(t), 'success') OR contains(lower(t), 'succeed')) THEN '攻击成功' WHEN (contains(lower(t), '失败') OR contains(lower(t), 'fail') OR contains(lower(t), '尝试') OR contains(lower(t), 'attempt') OR contains(lower(t), '未遂')) THEN '攻击失败' ELSE substr(t, 1, 30) END AS outcome FROM (SELECT regexp_replace(attack_result, '^\s+|\s+$', '', 'g') AS t FROM alert_log) a) o
GROUP BY outcome
