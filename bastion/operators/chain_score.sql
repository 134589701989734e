WITH allow AS (
  SELECT ip, arg_min_null(reason, line_no) AS reason FROM (
    SELECT line_no,
      CASE WHEN strpos(t, ',') > 0 THEN regexp_replace(substr(t, 1, strpos(t, ',') - 1), '^\s+|\s+$', '', 'g') ELSE t END AS ip,
      CASE WHEN strpos(t, ',') > 0 THEN nullif(regexp_replace(substr(t, strpos(t, ',') + 1), '^\s+|\s+$', '', 'g'), '') END AS reason
    FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM allowlist_lines) l
    WHERE t <> '' AND NOT starts_with(t, '#')) e
  GROUP BY ip),
black AS (
  SELECT DISTINCT ip FROM (
    SELECT regexp_replace(regexp_replace(regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g'), '^["'']+|["'']+$', '', 'g'), '^\s+|\s+$', '', 'g') AS ip
    FROM blacklist_export) c
  WHERE regexp_full_match(ip, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
    AND list_aggregate(list_transform(string_split(ip, '.'), lambda o: TRY_CAST(o AS INT) <= 255), 'bool_and')),
excl AS (
  SELECT ip, 'blacklist' AS listed_by, '来自黑名单' AS reason FROM black
  UNION ALL
  SELECT ip, 'allowlist' AS listed_by, reason FROM allow WHERE ip NOT IN (SELECT ip FROM black)),
kept AS (
  SELECT * FROM alert_log a WHERE a.src_ip IS NULL OR a.src_ip NOT IN (SELECT ip FROM excl))
SELECT src_ip, list_sort(coalesce(list(DISTINCT stage) FILTER (WHERE stage IS NOT NULL), [])) AS stages,
  least(count(DISTINCT stage) / 4.0, 1.0) * 10 AS chain FROM (
  SELECT src_ip, CASE WHEN (contains(lower(threat_type), '扫描') OR contains(lower(threat_type), 'scan') OR contains(lower(threat_type), '探测') OR contains(lower(threat_type), 'probe') OR contains(lower(threat_type), '指纹')) THEN '侦察' WHEN (contains(lower(threat_type), '注入') OR contains(lower(threat_type), 'injection') OR contains(lower(threat_type), 'sql') OR contains(lower(threat_type), 'xss') OR contains(lower(threat_type), '代码执行') OR contains(lower(threat_type), '命令执行')) THEN '漏洞利用' WHEN (contains(lower(threat_type), '上传') OR contains(lower(threat_type), 'upload') OR contains(lower(threat_type), 'webshell') OR contains(lower(threat_type), 'shell') OR contains(lower(threat_type), '后门')) THEN 'WebShell投递' WHEN (contains(lower(threat_type), '执行') OR contains(lower(threat_type), 'rce') OR contains(lower(threat_type), 'code exec') OR contains(lower(threat_type), 'cmd')) THEN '代码执行' WHEN (contains(lower(threat_type), '暴力') OR contains(lower(threat_type), 'brute') OR contains(lower(threat_type), '爆破') OR contains(lower(threat_type), '口令')) THEN '凭证攻击' WHEN (contains(lower(threat_type), '信息泄露') OR contains(lower(threat_type), 'info leak') OR contains(lower(threat_type), '信息泄漏')) THEN '信息窃取' END AS stage FROM kept WHERE src_ip IS NOT NULL) s GROUP BY src_ip
