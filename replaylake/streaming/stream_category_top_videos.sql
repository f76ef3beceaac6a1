SELECT
    category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(DISTINCT view_id) DESC, video_id)::INT AS place,
    video_id, count(DISTINCT view_id) AS n_views
FROM categories JOIN video_categories USING (category_id) JOIN videos USING (video_id) JOIN viewings USING (video_id)
WHERE viewed_at <= logged_at AND viewed_at::DATE > (SELECT max(logged_at)::DATE - 14 FROM viewings)
GROUP BY category_id, video_id
QUALIFY place <= 5
