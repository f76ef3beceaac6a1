WITH watched AS (
    SELECT user_id, coalesce(video_id, archive_id) AS content_id, count(*) AS n_rows
    FROM viewings
    WHERE user_id IS NOT NULL AND coalesce(video_id, archive_id) IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT a.content_id AS video1, b.content_id AS video2, count(*) AS n_users
    FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.content_id < b.content_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_users DESC, video1, video2)::INT AS place, * FROM pairs QUALIFY place <= 10
