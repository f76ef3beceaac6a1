WITH RECURSIVE requests AS (
    SELECT *, TRY_CAST(payload AS JSON) AS body FROM site_requests WHERE kind = 'edit_video'
), members AS (
    SELECT request_id, key, m.value ->> '$' AS text, m.type = 'NULL' OR CASE
        WHEN key = 'duration_min' THEN m.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS INT) IS NOT NULL
        WHEN ends_with(key, '_at') THEN m.type = 'VARCHAR'
            AND TRY_CAST(text AS TIMESTAMP)::VARCHAR IN (text, text || ' 00:00:00')
        ELSE m.type = 'VARCHAR'
    END AS readable
    FROM requests, json_each(body) m
    WHERE key IN (
        'title', 'description', 'duration_min', 'released_at', 'expires_at', 'origin_country',
        'multilingual', 'video_type'
    )
), parsed AS (
    -- `given` maps each key to a list of its one value, so that an explicit null differs from an omitted key.
    SELECT
        r.*,
        json_type(body) IS DISTINCT FROM 'OBJECT' OR coalesce(unreadable, false) AS malformed,
        coalesce(entries, MAP {}) AS given
    FROM requests r LEFT JOIN (
        SELECT request_id, bool_or(readable IS NOT TRUE) AS unreadable, map(list(key), list([text])) AS entries
        FROM members
        GROUP BY request_id
    ) USING (request_id)
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY requested_at, request_id) AS turn FROM parsed
), walk AS (
    -- `video` is the stored row, in the same form as `given`.
    SELECT video_id AS content_id, 0::BIGINT AS turn, NULL::BIGINT AS request_id, NULL::VARCHAR AS result, MAP {
        'title': [title], 'description': [description], 'duration_min': [duration_min::VARCHAR],
        'released_at': [released_at::VARCHAR], 'expires_at': [expires_at::VARCHAR],
        'origin_country': [origin_country], 'multilingual': [multilingual], 'video_type': [video_type]
    } AS video
    FROM videos
    UNION ALL
    SELECT content_id, turn, request_id, CASE
        WHEN malformed THEN 'malformed'
        WHEN expires_at <= released_at + INTERVAL 7 DAYS THEN 'too_short'
        WHEN released_at > TIMESTAMP '2024-01-31' THEN 'unreleased'
        WHEN length(title) <= 255 AND length(description) <= 512 AND length(origin_country) <= 128
            AND multilingual IN ('Y', 'N') AND released_at IS NOT NULL AND expires_at IS NOT NULL
            AND duration_min IS NOT NULL AND video_type IN ('Movie', 'Episode') THEN 'applied'
        ELSE 'invalid'
    END AS new_result, if(new_result = 'applied', changed, video)
    FROM (
        SELECT
            q.content_id, q.turn, q.request_id, q.malformed, w.video, map_concat(w.video, q.given) AS changed,
            changed['title'][1] AS title,
            changed['description'][1] AS description,
            changed['duration_min'][1] AS duration_min,
            TRY_CAST(changed['released_at'][1] AS TIMESTAMP) AS released_at,
            TRY_CAST(changed['expires_at'][1] AS TIMESTAMP) AS expires_at,
            changed['origin_country'][1] AS origin_country,
            changed['multilingual'][1] AS multilingual,
            changed['video_type'][1] AS video_type
        FROM walk w JOIN queue q ON q.content_id = w.content_id AND q.turn = w.turn + 1
    )
)
SELECT
    request_id,
    coalesce(result, 'unknown_video') AS outcome,
    CASE result WHEN 'too_short' THEN -20109 WHEN 'unreleased' THEN -20110 END AS code,
    video['title'][1] AS title,
    video['released_at'][1]::TIMESTAMP AS released_at,
    video['expires_at'][1]::TIMESTAMP AS expires_at
FROM requests LEFT JOIN walk USING (request_id)
