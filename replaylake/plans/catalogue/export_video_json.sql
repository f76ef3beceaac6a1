WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos
), objects AS (
    SELECT content_id, status, json_object(
        'id', content_id, 'nom', title, 'description', description, 'duree', duration_min,
        'dateSortie', strftime(released_at, '%Y-%m-%dT%H:%M:%S'),
        'paysOrigin', origin_country, 'multiLangue', multilingual,
        'dateExpiree', strftime(expires_at, '%Y-%m-%dT%H:%M:%S'), 'statut', status
    )::VARCHAR AS video_json
    FROM catalogue
)
SELECT * FROM objects
