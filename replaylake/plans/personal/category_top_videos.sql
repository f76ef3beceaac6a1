SELECT
    category_id,
    row_number() OVER (
        PARTITION BY category_id ORDER BY count(*) DESC, title, description, duration_min, origin_country, multilingual
    )::INT AS place,
    title, description, duration_min, origin_country, multilingual, count(*) AS n_views
FROM categories JOIN video_categories USING (category_id) JOIN videos USING (video_id) JOIN viewings USING (video_id)
WHERE viewed_at >= TIMESTAMP '2024-01-17'
GROUP BY category_id, title, description, duration_min, origin_country, multilingual
QUALIFY place <= 5
