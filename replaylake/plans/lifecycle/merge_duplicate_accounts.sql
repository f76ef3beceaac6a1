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
), members AS (
    SELECT user_id, min(origin) AS survivor_id FROM reached GROUP BY user_id HAVING user_id <> min(origin)
), fates AS (
    SELECT user_id, 'viewings' AS table_name, true AS moves FROM viewings JOIN members USING (user_id)
    UNION ALL
    SELECT user_id, 'favourites',
        (SELECT count(*) FROM favourites own WHERE own.user_id = survivor_id)
        + row_number() OVER (PARTITION BY survivor_id ORDER BY user_id, added_at) <= 300
    FROM favourites JOIN members USING (user_id)
    UNION ALL
    SELECT user_id, 'subscriptions',
        NOT EXISTS (FROM subscriptions own WHERE own.user_id = survivor_id AND own.show_id = handed.show_id)
        AND row_number() OVER (PARTITION BY survivor_id, show_id ORDER BY user_id) = 1
    FROM subscriptions handed JOIN members USING (user_id)
    UNION ALL
    SELECT user_id, 'user_categories',
        NOT EXISTS (FROM user_categories own WHERE own.user_id = survivor_id AND own.category_id = handed.category_id)
        AND row_number() OVER (PARTITION BY survivor_id, category_id ORDER BY user_id) = 1
    FROM user_categories handed JOIN members USING (user_id)
), cells AS (
    SELECT *, unnest(['viewings', 'favourites', 'subscriptions', 'user_categories']) AS table_name FROM members
)
SELECT user_id, table_name, survivor_id, count(*) FILTER (moves) AS n_moved, count(*) FILTER (NOT moves) AS n_dropped
FROM cells LEFT JOIN fates USING (user_id, table_name)
GROUP BY ALL
