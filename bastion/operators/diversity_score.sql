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
, per AS (SELECT src_ip, count(DISTINCT threat_type) AS k FROM kept WHERE src_ip IS NOT NULL GROUP BY src_ip),
tt AS (SELECT src_ip, threat_type, count(*) AS n, min(row_ord) AS f FROM kept WHERE src_ip IS NOT NULL AND threat_type IS NOT NULL GROUP BY 1, 2),
top AS (SELECT src_ip, list(threat_type ORDER BY n DESC, f) AS l FROM tt GROUP BY src_ip)
SELECT per.src_ip, k, CAST(printf('%.1f', CAST(least(k / greatest((SELECT max(k) FROM per), 1), 1) * 15 AS DOUBLE)) AS DOUBLE) AS diversity,
  coalesce(l[1:5], []) AS top_threats FROM per LEFT JOIN top USING (src_ip)
