WITH screened AS (
    SELECT *, CASE
        WHEN (video_id IS NULL) = (archive_id IS NULL) THEN 'bad_reference'
        WHEN video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos) THEN 'unknown_video'
        WHEN archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM archived_videos) THEN 'unknown_video'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM site_users) THEN 'unknown_user'
    END AS refusal
    FROM favourites
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY refusal, user_id ORDER BY added_at, video_id, archive_id) AS turn
    FROM screened
)
SELECT
    user_id, video_id, archive_id, added_at,
    coalesce(refusal, if(turn > 300, 'quota', 'accepted')) AS outcome,
    CASE outcome WHEN 'quota' THEN -20104 END AS code
FROM numbered
