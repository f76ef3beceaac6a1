SELECT
    user_id, login,
    (SELECT count(DISTINCT show_id) FROM subscriptions WHERE user_id = u.user_id) AS n_subscriptions,
    (SELECT count(DISTINCT video_id) + count(DISTINCT archive_id) FROM favourites WHERE user_id = u.user_id)
        AS n_favourites,
    (SELECT count(DISTINCT view_id) FROM viewings WHERE user_id = u.user_id) AS n_views,
    (SELECT count(DISTINCT coalesce(video_id, archive_id)) FROM viewings WHERE user_id = u.user_id) AS n_videos_watched
FROM site_users u
