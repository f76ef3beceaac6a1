WITH links (table_name, video_id, archive_id) AS (
    SELECT 'viewings', video_id, archive_id FROM viewings
    UNION ALL SELECT 'episodes', video_id, archive_id FROM episodes
    UNION ALL SELECT 'favourites', video_id, archive_id FROM favourites
    UNION ALL SELECT 'video_categories', video_id, archive_id FROM video_categories
)
SELECT table_name, video_id AS content_id, 'archive_id' AS moved_to, count(*) AS n_rows
FROM links
WHERE archive_id IS NULL AND video_id IN (SELECT archive_id FROM archived_videos EXCEPT SELECT video_id FROM videos)
GROUP BY ALL
UNION ALL
SELECT table_name, archive_id, 'video_id', count(*)
FROM links
WHERE video_id IS NULL AND archive_id IN (SELECT video_id FROM videos EXCEPT SELECT archive_id FROM archived_videos)
GROUP BY ALL
