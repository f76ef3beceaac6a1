WITH RECURSIVE firsts AS (
    SELECT user_id AS a, min(user_id) OVER (PARTITION BY email) AS b FROM site_users WHERE email IS NOT NULL
    UNION
    SELECT user_id, min(user_id) OVER (PARTITION BY login, password_hash)
    FROM site_users
    WHERE login IS NOT NULL AND password_hash IS NOT NULL
), links AS MATERIALIZED (
    SELECT a, b FROM firsts WHERE a <> b UNION SELECT b, a FROM firsts WHERE a <> b
), reached (user_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
