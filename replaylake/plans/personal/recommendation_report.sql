WITH top_videos AS (
    SELECT
        category_id,
        row_number() OVER (
            PARTITION BY category_id
            ORDER BY count(*) DESC, title, description, duration_min, origin_country, multilingual
        )::INT AS place,
        title, description, duration_min, origin_country, multilingual, count(*) AS n_views
    FROM categories JOIN video_categories USING (category_id) JOIN videos USING (video_id)
    JOIN viewings USING (video_id)
    WHERE viewed_at >= TIMESTAMP '2024-01-17'
    GROUP BY category_id, title, description, duration_min, origin_country, multilingual
    QUALIFY place <= 5
), items AS (
    SELECT category_id, string_agg(concat(
        '   - Titre: ', title, E'\n     Description: ', description, E'\n     Durée: ', duration_min,
        E' min\n     Pays d''origine: ', origin_country, E'\n     MultiLangue: ', multilingual, E'\n\n'
    ), '' ORDER BY place) AS listing
    FROM top_videos
    GROUP BY category_id
), bodies AS (
    SELECT user_id, string_agg(concat(
        'Catégorie: ', category_name, E'\n', coalesce(listing, E'    Aucune vidéo disponible pour cette catégorie.\n\n')
    ), '' ORDER BY category_id) AS body
    FROM (SELECT DISTINCT * FROM user_categories) JOIN categories USING (category_id)
    LEFT JOIN items USING (category_id)
    GROUP BY user_id
)
SELECT user_id, CASE WHEN body IS NULL THEN 'no_categories' ELSE 'ok' END AS outcome, body
FROM site_users LEFT JOIN bodies USING (user_id)
