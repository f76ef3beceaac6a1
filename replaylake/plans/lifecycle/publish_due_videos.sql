WITH links (table_name, video_id, archive_id) AS (
    SELECT 'viewings', video_id, archive_id FROM viewings
    UNION ALL SELECT 'episodes', video_id, archive_id FROM episodes
    UNION ALL SELECT 'favourites', video_id, archive_id FROM favourites
    UNION ALL SELECT 'video_categories', video_id, archive_id FROM video_categories
), outcomes AS (
    SELECT archive_id, CASE
        WHEN archive_id IN (SELECT archive_id FROM episodes JOIN shows USING (show_id) WHERE status = 'ARCHIVE')
            THEN 'show_archived'
        WHEN expires_at <= released_at + INTERVAL 7 DAYS THEN 'too_short'
        WHEN archive_id IN (SELECT video_id FROM videos) THEN 'id_taken'
        ELSE 'published'
    END AS outcome
    FROM archived_videos
    WHERE released_at <= TIMESTAMP '2024-01-31' AND expires_at > TIMESTAMP '2024-01-31'
)
SELECT
    o.archive_id, outcome, CASE outcome WHEN 'too_short' THEN -20107 END AS code,
    count(*) FILTER (table_name = 'viewings') AS n_viewings,
    count(*) FILTER (table_name = 'episodes') AS n_episodes,
    count(*) FILTER (table_name = 'favourites') AS n_favourites,
    count(*) FILTER (table_name = 'video_categories') AS n_categories
FROM outcomes o LEFT JOIN links l ON l.archive_id = CASE WHEN outcome = 'published' THEN o.archive_id END
GROUP BY ALL
