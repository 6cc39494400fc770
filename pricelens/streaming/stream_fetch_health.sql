SELECT site, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_fetches,
       count(*) FILTER (status = 200 AND html <> '') AS n_good,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_errors,
       count(*) FILTER (status IS NULL) AS n_no_answer
FROM (SELECT DISTINCT * FROM rival_pages)
GROUP BY site, hour_start
