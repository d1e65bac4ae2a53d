-- Order rows and distinct buyers per (hour, category).
SELECT date_trunc('hour', ts) AS hour_start, category, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS buyers
FROM shop_actions WHERE action = 4
GROUP BY 1, 2
