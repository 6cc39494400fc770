WITH terms AS (
    SELECT replace(replace(oemsku, '-', ''), ' ', '') AS search_term, count(*) AS n_lines
    FROM price_list
    WHERE oemsku IS NOT NULL
    GROUP BY search_term
), searches AS (
    SELECT rival.site, search_term, replace(rival.search_template, '{}', search_term) AS url, n_lines
    FROM (SELECT *, unnest((SELECT list(rival_sites) FROM rival_sites)) AS rival FROM terms)
)
SELECT searches.site, search_term, url, n_lines, count(DISTINCT fetch_id) AS n_attempts
FROM searches LEFT JOIN rival_pages USING (url)
GROUP BY searches.site, search_term, url, n_lines
HAVING count(*) FILTER (status = 200 AND html <> '') = 0
