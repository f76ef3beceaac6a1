WITH links (table_name, video_id, archive_id) AS (
    SELECT 'viewings', video_id, archive_id FROM viewings
    UNION ALL SELECT 'episodes', video_id, archive_id FROM episodes
    UNION ALL SELECT 'favourites', video_id, archive_id FROM favourites
    UNION ALL SELECT 'video_categories', video_id, archive_id FROM video_categories
), candidates AS (
    SELECT DISTINCT content_id, title, CASE
        WHEN video_id IS NULL THEN 'unknown_video'
        WHEN expires_at IS NULL OR expires_at > TIMESTAMP '2024-01-31' THEN 'not_expired'
        WHEN content_id IN (SELECT archive_id FROM archived_videos) THEN 'id_taken'
    END AS refusal
    FROM site_requests LEFT JOIN videos ON video_id = content_id
    WHERE kind = 'delete_video' AND content_id IS NOT NULL
), outcomes AS (
    SELECT content_id, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN title IN (SELECT title FROM archived_videos) THEN 'title_taken'
        WHEN title IS NOT NULL AND content_id > min(content_id) OVER (PARTITION BY refusal, title) THEN 'title_taken'
        ELSE 'archived'
    END AS outcome
    FROM candidates
)
SELECT content_id, outcome, CASE outcome WHEN 'not_expired' THEN -20105 END AS code, count(table_name) AS n_links
FROM outcomes LEFT JOIN links ON video_id = CASE WHEN outcome = 'archived' THEN content_id END
GROUP BY ALL
