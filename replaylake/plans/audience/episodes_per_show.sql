SELECT show_id, count(coalesce(video_id, archive_id)) AS n_episodes FROM episodes GROUP BY show_id
