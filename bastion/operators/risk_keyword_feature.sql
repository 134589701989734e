SELECT source_ip, CAST(max(CASE WHEN contains(lower(threat_type), 'sql') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '注入') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'injection') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'rce') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '代码执行') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'webshell') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'webshell') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '上传') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'upload') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '暴力') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'brute') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '爆破') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '口令') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '扫描') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'scan') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), '漏洞') THEN 1 ELSE 0 END) + max(CASE WHEN contains(lower(threat_type), 'vuln') THEN 1 ELSE 0 END) AS INT) AS risk_hits FROM top_attackers WHERE source_ip IS NOT NULL GROUP BY source_ip
