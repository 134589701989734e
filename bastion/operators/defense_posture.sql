SELECT count(*) AS n,
  CAST(printf('%.4f', CAST(count(*) FILTER (WHERE regexp_replace(hit_whitelist, '^\s+|\s+$', '', 'g') IS NOT NULL AND regexp_replace(hit_whitelist, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(hit_whitelist, '^\s+|\s+$', '', 'g') NOT IN ('否', '~', '-', 'No', 'False', '0')) / count(*) AS DOUBLE)) AS DOUBLE) AS whitelist_rate,
  CAST(printf('%.4f', CAST(count(*) FILTER (WHERE (contains(lower(attack_result), 'block') OR contains(lower(attack_result), '阻断') OR contains(lower(attack_result), '拒绝') OR contains(lower(attack_result), 'deny'))) / count(*) AS DOUBLE)) AS DOUBLE) AS block_rate,
  CAST(printf('%.4f', CAST(count(*) FILTER (WHERE (contains(severity, '高危') OR contains(severity, '严重') OR contains(severity, 'critical') OR contains(severity, 'high') OR contains(severity, '高') OR contains(severity, '紧急'))) / count(*) AS DOUBLE)) AS DOUBLE) AS high_share
FROM alert_log
