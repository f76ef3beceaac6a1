WITH links (table_name, owner_id, video_id, archive_id) AS (
    SELECT 'viewings', view_id, video_id, archive_id FROM viewings
    UNION ALL SELECT 'episodes', show_id, video_id, archive_id FROM episodes
    UNION ALL SELECT 'favourites', user_id, video_id, archive_id FROM favourites
    UNION ALL SELECT 'video_categories', category_id, video_id, archive_id FROM video_categories
)
SELECT *, CASE WHEN video_id IS NULL THEN 'neither' ELSE 'both' END AS rule, count(*) AS n_rows
FROM links
WHERE (video_id IS NULL) = (archive_id IS NULL)
GROUP BY ALL
