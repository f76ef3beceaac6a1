WITH links (table_name, video_id, archive_id) AS (
    SELECT 'viewings', video_id, archive_id FROM viewings
    UNION ALL SELECT 'episodes', video_id, archive_id FROM episodes
    UNION ALL SELECT 'favourites', video_id, archive_id FROM favourites
    UNION ALL SELECT 'video_categories', video_id, archive_id FROM video_categories
), outcomes AS (
    SELECT DISTINCT content_id, CASE
        WHEN archive_id IS NULL THEN 'unknown_video'
        WHEN (released_at <= TIMESTAMP '2024-01-31' AND expires_at > TIMESTAMP '2024-01-31'
            AND expires_at > released_at + INTERVAL 7 DAYS) IS NOT TRUE THEN 'not_due'
        WHEN content_id IN (SELECT video_id FROM videos) THEN 'id_taken'
        ELSE 'restored'
    END AS outcome
    FROM site_requests LEFT JOIN archived_videos ON archive_id = content_id
    WHERE kind = 'delete_archived' AND content_id IS NOT NULL
)
SELECT content_id, outcome, CASE outcome WHEN 'not_due' THEN -20107 END AS code, count(table_name) AS n_links
FROM outcomes LEFT JOIN links ON archive_id = CASE WHEN outcome = 'restored' THEN content_id END
GROUP BY ALL
