SELECT (w.viewed_at::DATE + days_later::INT)::TIMESTAMP AS window_end, category_name, count(*) AS n_views
FROM video_categories l
JOIN videos USING (video_id)
JOIN categories USING (category_id)
JOIN viewings w ON coalesce(w.video_id, w.archive_id) = l.video_id,
generate_series(1, 14) AS windows (days_later)
WHERE w.viewed_at BETWEEN w.logged_at - INTERVAL 24 HOURS AND w.logged_at
GROUP BY ALL
