WITH requests AS (
    SELECT *, TRY_CAST(payload AS JSON) AS body FROM site_requests WHERE kind = 'edit_user'
), edits AS (
    SELECT
        user_id, requested_at, request_id,
        body ->> '$.newsletter' AS new_newsletter, body ->> '$.country' AS new_country
    FROM requests
    WHERE json_type(body) = 'OBJECT'
        AND (NOT json_exists(body, '$.newsletter') OR new_newsletter IN ('Y', 'N'))
        AND (NOT json_exists(body, '$.country')
            OR (json_type(body, '$.country') = 'VARCHAR' AND length(new_country) <= 128))
)
SELECT
    user_id,
    coalesce(arg_max(new_newsletter, (requested_at, request_id)), u.newsletter) AS newsletter,
    coalesce(arg_max(new_country, (requested_at, request_id)), u.country) AS country,
    count(request_id) AS n_edits
FROM site_users u LEFT JOIN edits USING (user_id)
GROUP BY user_id, u.newsletter, u.country
