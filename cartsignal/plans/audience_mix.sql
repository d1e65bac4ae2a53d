-- Per item: event-weighted tenure, age and level shares and user-weighted sex shares of its history rows.
WITH u AS (
  SELECT user_id, CAST(CASE trim(age) WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3 WHEN '36-45岁' THEN 4
                 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 WHEN '-1' THEN -1 END AS INTEGER) AS age_code, sex, level,
         DATE '2016-04-09' - (CASE WHEN regexp_full_match(registered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registered, '%Y-%m-%d') AS DATE) END) AS days
  FROM shop_users
), t AS (
  SELECT user_id, age_code, sex, level, CAST(round(days / 30.0) AS INTEGER) AS months FROM u
), h AS (SELECT * FROM shop_actions WHERE ts < TIMESTAMP '2016-04-09 00:00:00')
SELECT h.item_id,
  AVG(u.months) AS mean_months,
  COUNT(CASE WHEN u.age_code = -1 THEN 1 END)::DOUBLE / COUNT(*) AS age_share_m1,
  COUNT(CASE WHEN u.age_code = 1 THEN 1 END)::DOUBLE / COUNT(*) AS age_share_1,
  COUNT(CASE WHEN u.age_code = 2 THEN 1 END)::DOUBLE / COUNT(*) AS age_share_2,
  COUNT(CASE WHEN u.age_code = 3 THEN 1 END)::DOUBLE / COUNT(*) AS age_share_3,
  COUNT(CASE WHEN u.age_code = 4 THEN 1 END)::DOUBLE / COUNT(*) AS age_share_4,
  COUNT(CASE WHEN u.age_code = 5 THEN 1 END)::DOUBLE / COUNT(*) AS age_share_5,
  COUNT(CASE WHEN u.age_code = 6 THEN 1 END)::DOUBLE / COUNT(*) AS age_share_6,
  COUNT(CASE WHEN u.level = 1 THEN 1 END)::DOUBLE / COUNT(*) AS level_share_1,
  COUNT(CASE WHEN u.level = 2 THEN 1 END)::DOUBLE / COUNT(*) AS level_share_2,
  COUNT(CASE WHEN u.level = 3 THEN 1 END)::DOUBLE / COUNT(*) AS level_share_3,
  COUNT(CASE WHEN u.level = 4 THEN 1 END)::DOUBLE / COUNT(*) AS level_share_4,
  COUNT(CASE WHEN u.level = 5 THEN 1 END)::DOUBLE / COUNT(*) AS level_share_5,
  COUNT(DISTINCT CASE WHEN u.sex = 0 THEN h.user_id END)::DOUBLE / COUNT(DISTINCT h.user_id) AS sex_share_0,
  COUNT(DISTINCT CASE WHEN u.sex = 1 THEN h.user_id END)::DOUBLE / COUNT(DISTINCT h.user_id) AS sex_share_1,
  COUNT(DISTINCT CASE WHEN u.sex = 2 THEN h.user_id END)::DOUBLE / COUNT(DISTINCT h.user_id) AS sex_share_2
FROM h LEFT JOIN t u ON u.user_id = h.user_id
GROUP BY h.item_id
