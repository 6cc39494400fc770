WITH fetches AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           coalesce(status = 200 AND html <> '', false) AS good
    FROM (SELECT DISTINCT * FROM rival_pages)
)
SELECT fetch_id, site, url, fetched_at, status, strlen(html) AS html_bytes,
       CASE WHEN good AND row_number() OVER (PARTITION BY url, good ORDER BY fetched_at DESC, fetch_id DESC) = 1
            THEN 'current'
            WHEN row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1 THEN 'latest'
            WHEN max(fetched_at::DATE) OVER () - fetched_at::DATE < 7 THEN 'recent'
       END AS kept_as
FROM fetches
QUALIFY kept_as IS NOT NULL
