WITH watched AS (
    SELECT user_id, coalesce(video_id, archive_id) AS content_id, count(*) AS n_rows
    FROM viewings
    WHERE user_id IS NOT NULL AND coalesce(video_id, archive_id) IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id, count(*)::INT AS n_videos, min(expires_at) AS first_expiry,
    list(content_id ORDER BY expires_at, content_id) AS video_ids
FROM (SELECT DISTINCT user_id, coalesce(video_id, archive_id) AS content_id FROM favourites)
ANTI JOIN watched USING (user_id, content_id)
JOIN site_users USING (user_id)
JOIN videos ON video_id = content_id
WHERE expires_at > TIMESTAMP '2024-01-31' AND expires_at <= TIMESTAMP '2024-02-03'
GROUP BY user_id
