WITH watched AS (
    SELECT user_id, coalesce(video_id, archive_id) AS content_id, count(*) AS n_rows
    FROM viewings
    WHERE user_id IS NOT NULL AND coalesce(video_id, archive_id) IS NOT NULL
    GROUP BY ALL
), pair_viewers AS (
    SELECT a.user_id, a.content_id AS video1, b.content_id AS video2
    FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.content_id < b.content_id
    QUALIFY count(*) OVER (PARTITION BY video1, video2) >= 25
)
SELECT video1, video2, NULL::BIGINT AS video3, count(*) AS n_users FROM pair_viewers GROUP BY ALL
UNION ALL
SELECT a.video1, a.video2, b.video2, count(*)
FROM pair_viewers a JOIN pair_viewers b ON a.user_id = b.user_id AND a.video2 = b.video1
GROUP BY ALL
HAVING count(*) >= 25
