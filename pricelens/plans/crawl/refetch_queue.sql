WITH backwards AS (
    SELECT *,
           row_number() OVER latest_first AS age,
           bool_and(status IS NULL OR status = 429 OR status BETWEEN 500 AND 599) OVER latest_first AS failed_since
    FROM (SELECT DISTINCT fetch_id, site, url, fetched_at, status FROM rival_pages)
    WINDOW latest_first AS (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC)
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS n_failures FROM backwards WHERE failed_since
)
SELECT url, site, status AS last_status, fetched_at AS last_at, n_failures,
       CASE WHEN n_failures <= 2 THEN 'retry' ELSE 'give_up' END AS action
FROM streaks
WHERE age = 1
