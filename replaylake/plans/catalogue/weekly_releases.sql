SELECT video_id, title, description, duration_min, origin_country, multilingual, category_id, category_name
FROM video_categories JOIN videos USING (video_id) JOIN categories USING (category_id)
WHERE released_at >= TIMESTAMP '2024-01-24'
