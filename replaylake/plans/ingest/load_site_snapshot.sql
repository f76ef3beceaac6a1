WITH checked (table_name, sound, row_key) AS (
    SELECT 'viewings', (video_id IS NULL) <> (archive_id IS NULL), [view_id] FROM viewings
    UNION ALL SELECT 'subscriptions', true, [user_id, show_id] FROM subscriptions
    UNION ALL SELECT 'user_categories', true, [user_id, category_id] FROM user_categories
    UNION ALL SELECT 'episodes', (video_id IS NULL) <> (archive_id IS NULL), NULL FROM episodes
    UNION ALL SELECT 'favourites', (video_id IS NULL) <> (archive_id IS NULL), NULL FROM favourites
    UNION ALL SELECT 'video_categories', (video_id IS NULL) <> (archive_id IS NULL), NULL FROM video_categories
    UNION ALL SELECT 'categories', length(category_name) <= 128, NULL FROM categories
    UNION ALL SELECT 'site_users',
        length(login) <= 128 AND length(password_hash) <= 255 AND length(last_name) <= 128
        AND length(first_name) <= 128 AND length(email) <= 255 AND length(country) <= 128
        AND newsletter IN ('Y', 'N') AND born_at IS NOT NULL AND registered_at IS NOT NULL, NULL
    FROM site_users
    UNION ALL SELECT 'videos',
        length(title) <= 255 AND length(description) <= 512 AND length(origin_country) <= 128
        AND multilingual IN ('Y', 'N') AND released_at IS NOT NULL AND expires_at IS NOT NULL
        AND duration_min IS NOT NULL AND video_type IN ('Movie', 'Episode') AND expires_at > released_at, NULL
    FROM videos
    UNION ALL SELECT 'archived_videos',
        length(title) <= 255 AND length(description) <= 512 AND length(origin_country) <= 128
        AND multilingual IN ('Y', 'N') AND released_at IS NOT NULL AND expires_at IS NOT NULL
        AND duration_min IS NOT NULL AND video_type IN ('Movie', 'Episode'), NULL
    FROM archived_videos
    UNION ALL SELECT 'shows',
        length(title) <= 255 AND length(description) <= 512 AND length(origin_country) <= 128
        AND multilingual IN ('Y', 'N') AND released_at IS NOT NULL AND expires_at IS NOT NULL
        AND status IN ('ACTIVE', 'ARCHIVE') AND expires_at > released_at, NULL
    FROM shows
), table_names AS (
    SELECT unnest([
        'categories', 'site_users', 'videos', 'archived_videos', 'shows', 'episodes', 'video_categories',
        'user_categories', 'subscriptions', 'favourites', 'viewings'
    ]) AS table_name
)
SELECT
    table_name,
    count(checked.table_name) AS n_read,
    n_read - count(*) FILTER (sound) AS n_quarantined,
    count(row_key) FILTER (sound) - count(DISTINCT row_key) FILTER (sound) AS n_repeats,
    count(*) FILTER (sound) - n_repeats AS n_loaded
FROM table_names LEFT JOIN checked USING (table_name)
GROUP BY table_name
