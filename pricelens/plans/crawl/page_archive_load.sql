SELECT site, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
       count(*) AS n_fetches,
       count(*) FILTER (status = 200 AND html <> '') AS n_good,
       count(DISTINCT url) AS n_urls,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM rival_pages)
GROUP BY site, fetch_day
