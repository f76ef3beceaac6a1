WITH links (table_name, video_id, archive_id) AS (
    SELECT 'viewings', video_id, archive_id FROM viewings
    UNION ALL SELECT 'episodes', video_id, archive_id FROM episodes
    UNION ALL SELECT 'favourites', video_id, archive_id FROM favourites
    UNION ALL SELECT 'video_categories', video_id, archive_id FROM video_categories
), changes AS (
    SELECT show_id, TRY_CAST(payload AS JSON) ->> '$.status' AS new_status
    FROM site_requests SEMI JOIN shows USING (show_id)
    WHERE kind = 'show_status' AND new_status IN ('ACTIVE', 'ARCHIVE')
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY requested_at DESC, request_id DESC) = 1
), show_episodes AS (
    SELECT video_id, archive_id, new_status, coalesce(new_status, status) AS final_status
    FROM episodes JOIN shows USING (show_id) LEFT JOIN changes USING (show_id)
), candidates AS (
    SELECT video_id, title,
        CASE WHEN video_id IN (SELECT archive_id FROM archived_videos) THEN 'id_taken' END AS refusal
    FROM videos
    WHERE video_id IN (SELECT video_id FROM show_episodes WHERE new_status = 'ARCHIVE')
), outcomes AS (
    SELECT video_id, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN title IN (SELECT title FROM archived_videos) THEN 'title_taken'
        WHEN title IS NOT NULL AND video_id > min(video_id) OVER (PARTITION BY refusal, title) THEN 'title_taken'
        ELSE 'moved'
    END AS outcome
    FROM candidates
), comebacks AS (
    SELECT archive_id, CASE WHEN archive_id IN (SELECT video_id FROM videos) THEN 'id_taken' ELSE 'moved' END AS outcome
    FROM archived_videos
    SEMI JOIN (SELECT * FROM show_episodes WHERE new_status = 'ACTIVE') USING (archive_id)
    ANTI JOIN (SELECT * FROM show_episodes WHERE final_status = 'ARCHIVE') USING (archive_id)
    WHERE released_at <= TIMESTAMP '2024-01-31' AND expires_at > TIMESTAMP '2024-01-31'
        AND expires_at > released_at + INTERVAL 7 DAYS
)
SELECT o.video_id AS content_id, 'archive' AS direction, outcome, count(table_name) AS n_links
FROM outcomes o LEFT JOIN links l ON l.video_id = CASE WHEN outcome = 'moved' THEN o.video_id END
GROUP BY ALL
UNION ALL
SELECT o.archive_id, 'live', outcome, count(table_name)
FROM comebacks o LEFT JOIN links l ON l.archive_id = CASE WHEN outcome = 'moved' THEN o.archive_id END
GROUP BY ALL
