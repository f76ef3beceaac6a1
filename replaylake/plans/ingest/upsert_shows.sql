WITH requests AS (
    SELECT *, TRY_CAST(payload AS JSON) AS body FROM site_requests WHERE kind = 'put_show'
), members AS (
    SELECT request_id, key, m.value ->> '$' AS text, m.type = 'NULL' OR CASE
        WHEN ends_with(key, '_at') THEN m.type = 'VARCHAR'
            AND TRY_CAST(text AS TIMESTAMP)::VARCHAR IN (text, text || ' 00:00:00')
        ELSE m.type = 'VARCHAR'
    END AS readable
    FROM requests, json_each(body) m
    WHERE key IN (
        'title', 'description', 'released_at', 'expires_at', 'origin_country', 'multilingual'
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
        request_id, requested_at, show_id, category_id, malformed,
        given['title'][1] AS title,
        given['description'][1] AS description,
        TRY_CAST(coalesce(given['released_at'], ['2024-01-31'])[1] AS TIMESTAMP) AS released_at,
        TRY_CAST(given['expires_at'][1] AS TIMESTAMP) AS expires_at,
        given['origin_country'][1] AS origin_country,
        coalesce(given['multilingual'], ['N'])[1] AS multilingual
    FROM parsed
), winners AS (
    SELECT * FROM filled
    WHERE NOT malformed AND show_id IS NOT NULL AND expires_at > released_at
        AND length(title) <= 255 AND length(description) <= 512 AND length(origin_country) <= 128
        AND multilingual IN ('Y', 'N') AND released_at IS NOT NULL AND expires_at IS NOT NULL
        AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM shows ANTI JOIN winners USING (show_id)
UNION ALL
SELECT
    w.show_id, w.title, w.description, w.released_at, w.expires_at, w.origin_country, w.multilingual,
    if(s.show_id IS NULL, 'ACTIVE', s.status), w.category_id, if(s.show_id IS NULL, 'inserted', 'updated')
FROM winners w LEFT JOIN shows s ON s.show_id = w.show_id
