WITH RECURSIVE watched AS (
    SELECT user_id, coalesce(video_id, archive_id) AS content_id, count(*) AS n_rows
    FROM viewings
    WHERE user_id IS NOT NULL AND coalesce(video_id, archive_id) IS NOT NULL
    GROUP BY ALL
), audiences AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS audience FROM watched
), links AS MATERIALIZED (
    SELECT a.content_id AS one, b.content_id AS other
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.audience, b.audience
    HAVING count(*) >= 5 AND 5 * count(*) >= a.audience + b.audience - count(*)
), reached (content_id, origin) AS (
    SELECT content_id, content_id FROM watched
    UNION
    SELECT other, origin FROM reached JOIN links ON one = content_id WHERE origin < other
)
SELECT content_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY content_id
