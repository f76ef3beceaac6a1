WITH requests AS (
    SELECT *, TRY_CAST(payload AS JSON) AS body FROM site_requests WHERE kind = 'add_user'
), members AS (
    SELECT request_id, key, m.value ->> '$' AS text, m.type = 'NULL' OR CASE
        WHEN ends_with(key, '_at') THEN m.type = 'VARCHAR'
            AND TRY_CAST(text AS TIMESTAMP)::VARCHAR IN (text, text || ' 00:00:00')
        ELSE m.type = 'VARCHAR'
    END AS readable
    FROM requests, json_each(body) m
    WHERE key IN (
        'login', 'password_hash', 'last_name', 'first_name', 'born_at', 'email', 'registered_at',
        'newsletter', 'country'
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
        request_id, requested_at, malformed,
        given['login'][1] AS login,
        given['password_hash'][1] AS password_hash,
        given['last_name'][1] AS last_name,
        given['first_name'][1] AS first_name,
        TRY_CAST(given['born_at'][1] AS TIMESTAMP) AS born_at,
        given['email'][1] AS email,
        TRY_CAST(coalesce(given['registered_at'], ['2024-01-31'])[1] AS TIMESTAMP) AS registered_at,
        coalesce(given['newsletter'], ['N'])[1] AS newsletter,
        given['country'][1] AS country
    FROM parsed
), screened AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed'
        WHEN (
            length(login) <= 128 AND length(password_hash) <= 255 AND length(last_name) <= 128
            AND length(first_name) <= 128 AND length(email) <= 255 AND length(country) <= 128
            AND newsletter IN ('Y', 'N') AND born_at IS NOT NULL AND registered_at IS NOT NULL
        ) IS NOT TRUE THEN 'invalid'
    END AS refusal
    FROM filled
), with_free_email AS (
    SELECT * REPLACE (CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN email IN (SELECT email FROM site_users)
            OR row_number() OVER (PARTITION BY refusal, email ORDER BY requested_at, request_id) > 1
            THEN 'email_taken'
    END AS refusal)
    FROM screened r
), decided AS (
    SELECT * REPLACE (CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN EXISTS (SELECT 1 FROM site_users u WHERE u.login = r.login AND u.password_hash = r.password_hash)
            OR row_number() OVER (PARTITION BY refusal, login, password_hash ORDER BY requested_at, request_id) > 1
            THEN 'credentials_taken'
    END AS refusal)
    FROM with_free_email r
), numbered AS (
    SELECT *, (SELECT coalesce(max(user_id), 0) FROM site_users)
        + row_number() OVER (PARTITION BY refusal ORDER BY requested_at, request_id) AS user_id
    FROM decided
)
SELECT
    request_id,
    coalesce(refusal, 'accepted') AS outcome,
    if(refusal IS NULL, user_id, NULL) AS user_id,
    if(refusal IS NULL, email, NULL) AS email,
    if(refusal IS NULL, registered_at, NULL) AS registered_at,
    if(refusal IS NULL, newsletter, NULL) AS newsletter
FROM numbered
