WITH numbered AS (
    SELECT
        *, added_at >= TIMESTAMP '2024-01-01' AS streamed,
        row_number() OVER (PARTITION BY user_id ORDER BY added_at) > 300 AS beyond
    FROM favourites
)
SELECT
    user_id,
    count(*) FILTER (NOT streamed) AS n_stored,
    count(*) FILTER (streamed AND NOT beyond) AS n_accepted,
    count(*) FILTER (streamed AND beyond) AS n_refused,
    min(added_at) FILTER (streamed AND beyond) AS first_refused_at
FROM numbered
GROUP BY user_id
HAVING bool_or(streamed)
