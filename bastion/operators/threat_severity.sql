SELECT l.level, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM (VALUES ('critical'), ('high'), ('medium'), ('low')) l(level)
LEFT JOIN (SELECT CASE WHEN (contains(lower(threat_type), 'sql注入') OR contains(lower(threat_type), 'sql injection') OR contains(lower(threat_type), 'rce') OR contains(lower(threat_type), 'remote code') OR contains(lower(threat_type), 'command injection') OR contains(lower(threat_type), '反序列化') OR contains(lower(threat_type), '文件上传') OR contains(lower(threat_type), 'webshell') OR contains(lower(threat_type), '权限提升') OR contains(lower(threat_type), '后门') OR contains(lower(threat_type), '代码执行') OR contains(lower(threat_type), '命令执行') OR contains(lower(threat_type), '远程代码') OR contains(lower(threat_type), '任意文件') OR contains(lower(threat_type), '缓冲区溢出') OR contains(lower(threat_type), '提权') OR contains(lower(threat_type), 'exploit') OR contains(lower(threat_type), 'cve-')) THEN 'critical' WHEN (contains(lower(threat_type), 'xss') OR contains(lower(threat_type), 'csrf') OR contains(lower(threat_type), 'ssrf') OR contains(lower(threat_type), 'xxe') OR contains(lower(threat_type), '文件包含') OR contains(lower(threat_type), '目录遍历') OR contains(lower(threat_type), '信息泄露') OR contains(lower(threat_type), '暴力破解') OR contains(lower(threat_type), '爆破') OR contains(lower(threat_type), '漏洞扫描') OR contains(lower(threat_type), '端口扫描') OR contains(lower(threat_type), '弱口令') OR contains(lower(threat_type), '拒绝服务') OR contains(lower(threat_type), 'dos') OR contains(lower(threat_type), 'ddos') OR contains(lower(threat_type), '欺骗') OR contains(lower(threat_type), '劫持') OR contains(lower(threat_type), '注入')) THEN 'high' WHEN (contains(lower(threat_type), '扫描') OR contains(lower(threat_type), '爬虫') OR contains(lower(threat_type), '探测') OR contains(lower(threat_type), 'fingerprint') OR contains(lower(threat_type), '扫描器') OR contains(lower(threat_type), '目录枚举') OR contains(lower(threat_type), '信息收集') OR contains(lower(threat_type), 'banner') OR contains(lower(threat_type), 'sensitive')) THEN 'medium' WHEN (contains(lower(threat_type), '正常访问') OR contains(lower(threat_type), '误报') OR contains(lower(threat_type), '白名单') OR contains(lower(threat_type), '其他') OR contains(lower(threat_type), '正常') OR contains(lower(threat_type), '允许')) THEN 'low' ELSE 'medium' END AS level, count(*) AS n FROM alert_log WHERE threat_type IS NOT NULL GROUP BY 1) c USING (level)
