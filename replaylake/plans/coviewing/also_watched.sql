WITH watched AS (
    SELECT user_id, coalesce(video_id, archive_id) AS content_id, count(*) AS n_rows
    FROM viewings
    WHERE user_id IS NOT NULL AND coalesce(video_id, archive_id) IS NOT NULL
    GROUP BY ALL
), audiences AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS audience FROM watched
)
SELECT
    a.content_id,
    row_number() OVER (PARTITION BY a.content_id ORDER BY count(*) DESC, b.content_id)::INT AS place,
    b.content_id AS other_id, count(*) AS n_users, count(*) / a.audience AS audience_share
FROM audiences a JOIN watched b ON a.user_id = b.user_id AND a.content_id <> b.content_id
WHERE b.content_id IN (SELECT video_id FROM videos)
GROUP BY a.content_id, a.audience, b.content_id
QUALIFY place <= 5
