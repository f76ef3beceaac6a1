WITH held (table_name, column_name, id) AS (
    SELECT 'viewings', 'video_id', video_id FROM viewings
    UNION ALL SELECT 'episodes', 'video_id', video_id FROM episodes
    UNION ALL SELECT 'favourites', 'video_id', video_id FROM favourites
    UNION ALL SELECT 'video_categories', 'video_id', video_id FROM video_categories
    UNION ALL SELECT 'viewings', 'archive_id', archive_id FROM viewings
    UNION ALL SELECT 'episodes', 'archive_id', archive_id FROM episodes
    UNION ALL SELECT 'favourites', 'archive_id', archive_id FROM favourites
    UNION ALL SELECT 'video_categories', 'archive_id', archive_id FROM video_categories
    UNION ALL SELECT 'viewings', 'user_id', user_id FROM viewings
    UNION ALL SELECT 'favourites', 'user_id', user_id FROM favourites
    UNION ALL SELECT 'subscriptions', 'user_id', user_id FROM subscriptions
    UNION ALL SELECT 'user_categories', 'user_id', user_id FROM user_categories
    UNION ALL SELECT 'episodes', 'show_id', show_id FROM episodes
    UNION ALL SELECT 'subscriptions', 'show_id', show_id FROM subscriptions
    UNION ALL SELECT 'video_categories', 'category_id', category_id FROM video_categories
    UNION ALL SELECT 'user_categories', 'category_id', category_id FROM user_categories
    UNION ALL SELECT 'shows', 'category_id', category_id FROM shows
), existing (column_name, id) AS (
    SELECT 'video_id', video_id FROM videos
    UNION ALL SELECT 'archive_id', archive_id FROM archived_videos
    UNION ALL SELECT 'user_id', user_id FROM site_users
    UNION ALL SELECT 'show_id', show_id FROM shows
    UNION ALL SELECT 'category_id', category_id FROM categories
)
SELECT table_name, column_name, id AS missing_id, count(*) AS n_rows
FROM held ANTI JOIN existing USING (column_name, id)
WHERE id IS NOT NULL
GROUP BY ALL
