WITH requests AS (
    SELECT *, TRY_CAST(payload AS JSON) AS body FROM site_requests WHERE kind = 'add_archived'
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
), filled AS (
    SELECT
        request_id, requested_at, content_id, malformed,
        given['title'][1] AS title,
        given['description'][1] AS description,
        given['duration_min'][1] AS duration_min,
        TRY_CAST(coalesce(given['released_at'], ['2024-01-31'])[1] AS TIMESTAMP) AS released_at,
        TRY_CAST(given['expires_at'][1] AS TIMESTAMP) AS expires_at,
        given['origin_country'][1] AS origin_country,
        coalesce(given['multilingual'], ['N'])[1] AS multilingual,
        given['video_type'][1] AS video_type
    FROM parsed
), screened AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed'
        WHEN expires_at > TIMESTAMP '2024-01-31'
            AND (released_at <= TIMESTAMP '2024-01-31' OR expires_at <= released_at + INTERVAL 7 DAYS) THEN 'bad_dates'
        WHEN (
            length(title) <= 255 AND length(description) <= 512 AND length(origin_country) <= 128
            AND multilingual IN ('Y', 'N') AND released_at IS NOT NULL AND expires_at IS NOT NULL
            AND duration_min IS NOT NULL AND video_type IN ('Movie', 'Episode') AND content_id IS NOT NULL
        ) IS NOT TRUE THEN 'invalid'
    END AS refusal
    FROM filled
), with_free_id AS (
    SELECT * REPLACE (CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN content_id IN (SELECT video_id FROM videos UNION SELECT archive_id FROM archived_videos)
            OR row_number() OVER (PARTITION BY refusal, content_id ORDER BY requested_at, request_id) > 1
            THEN 'id_taken'
    END AS refusal)
    FROM screened r
), decided AS (
    SELECT * REPLACE (CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN title IN (SELECT title FROM archived_videos)
            OR row_number() OVER (PARTITION BY refusal, title ORDER BY requested_at, request_id) > 1
            THEN 'title_taken'
    END AS refusal)
    FROM with_free_id r
)
SELECT
    request_id,
    coalesce(refusal, 'accepted') AS outcome,
    CASE refusal WHEN 'bad_dates' THEN -20106 END AS code,
    if(refusal IS NULL, title, NULL) AS title,
    if(refusal IS NULL, released_at, NULL) AS released_at,
    if(refusal IS NULL, multilingual, NULL) AS multilingual
FROM decided
