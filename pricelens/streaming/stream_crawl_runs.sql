WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY site ORDER BY fetched_at) AS gap
    FROM (SELECT DISTINCT * FROM rival_pages)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY site ORDER BY fetched_at) AS run_no FROM gaps
)
SELECT site, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS n_fetches,
       count(*) FILTER (status = 200 AND html <> '') AS n_good
FROM numbered
GROUP BY site, run_no
