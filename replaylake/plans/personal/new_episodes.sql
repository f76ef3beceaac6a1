WITH subscribed AS (
    SELECT DISTINCT user_id, show_id, title AS show_title
    FROM subscriptions JOIN site_users USING (user_id) JOIN shows USING (show_id)
), news AS (
    SELECT
        user_id, show_id,
        row_number() OVER (PARTITION BY user_id, show_id ORDER BY released_at DESC, video_id)::INT AS place,
        video_id, title, description, duration_min, origin_country, multilingual
    FROM subscribed JOIN episodes USING (show_id) JOIN videos USING (video_id)
    ANTI JOIN viewings USING (user_id, video_id)
    WHERE released_at >= TIMESTAMP '2024-01-17'
)
SELECT * FROM news
