SELECT row_ord, time FROM alert_log WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 00:00:00'
