WITH compared (rule, row_id, first_value, second_value) AS (
    SELECT 'email', user_id, email, '' FROM site_users
    UNION ALL SELECT 'credentials', user_id, login, password_hash FROM site_users
    UNION ALL SELECT 'archive_title', archive_id, title, '' FROM archived_videos
)
SELECT rule, row_id, min(row_id) OVER alike AS first_id, count(*) OVER alike AS n_rows
FROM compared
WHERE first_value IS NOT NULL AND second_value IS NOT NULL
WINDOW alike AS (PARTITION BY rule, first_value, second_value)
QUALIFY n_rows > 1
