-- The user file with registration parsed to a date when it is exactly a valid yyyy-MM-dd date.
SELECT user_id, age, sex, level,
       CASE WHEN regexp_full_match(registered, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(registered, '%Y-%m-%d') AS DATE) END AS registered
FROM shop_users
