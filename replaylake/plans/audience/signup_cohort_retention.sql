WITH members AS (
    SELECT user_id, registered_at, date_trunc('week', registered_at)::DATE AS cohort_week
    FROM site_users
    WHERE registered_at < TIMESTAMP '2024-01-31'
), weeks AS (
    SELECT DATE '2023-10-30' + 7 * n::INT AS view_week FROM range(14) AS numbers (n)
), active AS (
    SELECT DISTINCT user_id, date_trunc('week', viewed_at)::DATE AS view_week, true AS is_active
    FROM viewings JOIN members USING (user_id)
    WHERE viewed_at >= greatest(registered_at, TIMESTAMP '2023-11-01') AND viewed_at < TIMESTAMP '2024-01-31'
)
SELECT
    cohort_week,
    view_week,
    ((view_week - cohort_week) // 7)::INT AS weeks_since,
    count(*) AS n_accounts,
    count(is_active) AS n_active,
    count(is_active) / count(*) AS retention
FROM members JOIN weeks ON view_week >= cohort_week LEFT JOIN active USING (user_id, view_week)
GROUP BY cohort_week, view_week
