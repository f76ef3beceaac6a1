SELECT
    user_id,
    (SELECT count(*) FROM user_categories WHERE user_id = u.user_id) AS n_categories,
    (SELECT count(*) FROM favourites WHERE user_id = u.user_id) AS n_favourites,
    (SELECT count(*) FROM subscriptions WHERE user_id = u.user_id) AS n_subscriptions,
    (SELECT count(*) FROM viewings WHERE user_id = u.user_id) AS n_viewings
FROM site_users u
WHERE user_id IN (SELECT user_id FROM site_requests WHERE kind = 'delete_user')
