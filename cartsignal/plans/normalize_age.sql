-- Ordinal code of each user's age band, blanks around the text ignored.
SELECT user_id, CAST(CASE trim(age) WHEN '15岁以下' THEN 1 WHEN '16-25岁' THEN 2 WHEN '26-35岁' THEN 3 WHEN '36-45岁' THEN 4
                 WHEN '46-55岁' THEN 5 WHEN '56岁以上' THEN 6 WHEN '-1' THEN -1 END AS INTEGER) AS age_code
FROM shop_users
