SELECT video_id, title, expires_at, rank() OVER (ORDER BY expires_at) AS place
FROM videos
WHERE expires_at > TIMESTAMP '2024-01-31' AND expires_at <= TIMESTAMP '2024-02-03'
