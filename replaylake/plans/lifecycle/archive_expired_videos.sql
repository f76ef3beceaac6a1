WITH links (table_name, video_id, archive_id) AS (
    SELECT 'viewings', video_id, archive_id FROM viewings
    UNION ALL SELECT 'episodes', video_id, archive_id FROM episodes
    UNION ALL SELECT 'favourites', video_id, archive_id FROM favourites
    UNION ALL SELECT 'video_categories', video_id, archive_id FROM video_categories
), candidates AS (
    SELECT video_id, title,
        CASE WHEN video_id IN (SELECT archive_id FROM archived_videos) THEN 'id_taken' END AS refusal
    FROM videos
    WHERE expires_at <= TIMESTAMP '2024-01-31'
), outcomes AS (
    SELECT video_id, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN title IN (SELECT title FROM archived_videos) THEN 'title_taken'
        WHEN title IS NOT NULL AND video_id > min(video_id) OVER (PARTITION BY refusal, title) THEN 'title_taken'
        ELSE 'archived'
    END AS outcome
    FROM candidates
)
SELECT
    o.video_id, outcome,
    count(*) FILTER (table_name = 'viewings') AS n_viewings,
    count(*) FILTER (table_name = 'episodes') AS n_episodes,
    count(*) FILTER (table_name = 'favourites') AS n_favourites,
    count(*) FILTER (table_name = 'video_categories') AS n_categories
FROM outcomes o LEFT JOIN links l ON l.video_id = CASE WHEN outcome = 'archived' THEN o.video_id END
GROUP BY ALL
