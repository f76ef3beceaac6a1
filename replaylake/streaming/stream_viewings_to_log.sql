WITH marked AS (
    SELECT DISTINCT *, ((video_id IS NULL) = (archive_id IS NULL) OR viewed_at > logged_at) IS TRUE AS faulty
    FROM viewings
)
SELECT
    viewed_at::DATE AS view_day,
    count(*) FILTER (NOT faulty) AS n_logged,
    count(*) FILTER (faulty) AS n_quarantined,
    count(*) FILTER (NOT faulty AND logged_at::DATE > viewed_at::DATE) AS n_late
FROM marked
GROUP BY view_day
