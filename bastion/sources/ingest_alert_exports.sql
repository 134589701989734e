SELECT row_ord, source_file,
  CASE WHEN regexp_full_match(regexp_extract(source_file, '([^/\\]*)$', 1), 'SIP-report-KsearchLog-([0-9]{10}|[0-9]{14})[.]xlsx') THEN 'SIP' ELSE 'AF' END AS dialect,
  CAST(time AS DATE) AS day, time, src_ip, threat_type, severity, url, packet FROM alert_log
