-- Profile codes, months registered at 2016-04-09 and recent-registration flags.
WITH u AS (
  SELECT user_id, CAST(CASE trim(age) WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3 WHEN '36-45岁' THEN 4
                 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 WHEN '-1' THEN -1 END AS INTEGER) AS age_code, sex, level,
         DATE '2016-04-09' - (CASE WHEN regexp_full_match(registered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registered, '%Y-%m-%d') AS DATE) END) AS days
  FROM shop_users
)
SELECT user_id, age_code, sex, level, CAST(round(days / 30.0) AS INTEGER) AS months,
       CASE WHEN days <= 5 THEN 1 ELSE 0 END AS reg_within_5d,
       CASE WHEN days <= 10 THEN 1 ELSE 0 END AS reg_within_10d,
       CASE WHEN days <= 15 THEN 1 ELSE 0 END AS reg_within_15d,
       CASE WHEN days <= 20 THEN 1 ELSE 0 END AS reg_within_20d,
       CASE WHEN days <= 25 THEN 1 ELSE 0 END AS reg_within_25d,
       CASE WHEN days <= 45 THEN 1 ELSE 0 END AS reg_within_45d
FROM u
