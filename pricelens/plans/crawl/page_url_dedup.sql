WITH parts AS (
    SELECT fetch_id, url,
           regexp_extract(url, '^[^?#]*') AS path,
           list_sort(regexp_extract_all(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '[^&]+')) AS pairs
    FROM shop_pages
)
SELECT CASE WHEN len(pairs) = 0 THEN path ELSE path || '?' || array_to_string(pairs, '&') END AS canonical_url,
       min(fetch_id) AS fetch_id,
       arg_min(url, fetch_id) AS url,
       count(DISTINCT fetch_id) AS n_fetches,
       count(DISTINCT url) AS n_spellings
FROM parts
GROUP BY canonical_url
