WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos WHERE archive_id NOT IN (SELECT video_id FROM videos)
), log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
), plays AS (
    SELECT viewed_at, viewed_at + to_minutes(duration_min) AS ends_at
    FROM log JOIN catalogue USING (content_id)
    WHERE viewed_at IS NOT NULL AND duration_min > 0
), changes AS (
    SELECT viewed_at AS instant, 1 AS change FROM plays
    UNION ALL
    SELECT ends_at, -1 FROM plays
    UNION ALL
    SELECT unnest(range(TIMESTAMP '2023-11-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)), 0
), levels AS (
    SELECT instant, sum(change) OVER (ORDER BY instant)::BIGINT AS playing FROM changes
)
SELECT instant::DATE AS view_day, playing AS peak, instant AS peak_at
FROM levels
WHERE instant >= TIMESTAMP '2023-11-01' AND instant < TIMESTAMP '2024-01-31'
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY playing DESC, instant) = 1
