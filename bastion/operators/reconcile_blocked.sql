WITH blocked AS (SELECT DISTINCT ip FROM (
  SELECT regexp_replace(split_part(substr(body, 2), '","', 1), '^["'']+|["'']+$', '', 'g') AS ip
  FROM (SELECT line_no, regexp_replace(line, '^"', '') AS body FROM blacklist_export) b
  WHERE line_no > 2 AND starts_with(body, '''') AND strpos(body, '","') > 0) c
WHERE regexp_full_match(ip, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
  AND list_aggregate(list_transform(string_split(ip, '.'), lambda o: TRY_CAST(o AS INT) <= 255), 'bool_and'))
SELECT entry_id, source_ip, CASE WHEN source_ip IN (SELECT ip FROM blocked) THEN true ELSE real_block END AS real_block,
  source_ip IN (SELECT ip FROM blocked) AS matched FROM top_attackers
