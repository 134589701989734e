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
SELECT e.ip, e.listed_by, e.reason, CAST(coalesce(h.n, 0) AS BIGINT) AS n,
  CASE WHEN h.n IS NULL THEN NULL WHEN h.n_typed > 0 THEN h.first_threat ELSE '无威胁类型' END AS example_threat
FROM excl e LEFT JOIN (
  SELECT src_ip, count(*) AS n, count(threat_type) AS n_typed,
         arg_min(threat_type, row_ord) FILTER (WHERE threat_type IS NOT NULL) AS first_threat
  FROM alert_log GROUP BY src_ip) h ON h.src_ip = e.ip
