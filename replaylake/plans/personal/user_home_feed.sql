WITH recent AS (
    SELECT video_id, count(DISTINCT view_id) AS n_views
    FROM viewings JOIN videos USING (video_id)
    WHERE viewed_at >= TIMESTAMP '2024-01-17'
    GROUP BY video_id
), hits AS (
    SELECT category_id, video_id
    FROM (SELECT DISTINCT category_id, video_id FROM video_categories) JOIN recent USING (video_id)
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY n_views DESC, video_id) <= 5
), offers AS (
    SELECT user_id, video_id, 'new_episode' AS reason
    FROM subscriptions JOIN episodes USING (show_id) JOIN videos USING (video_id)
    WHERE released_at >= TIMESTAMP '2024-01-17'
    UNION ALL
    SELECT user_id, video_id, 'popular' FROM user_categories JOIN hits USING (category_id)
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY reason, coalesce(n_views, 0) DESC, video_id)::INT AS place,
    video_id, reason, coalesce(n_views, 0) AS popularity
FROM (SELECT user_id, video_id, min(reason) AS reason FROM offers GROUP BY ALL)
JOIN site_users USING (user_id)
ANTI JOIN viewings USING (user_id, video_id)
LEFT JOIN recent USING (video_id)
QUALIFY place <= 10
