SELECT replace(replace(oemsku, '-', ''), ' ', '') AS search_term,
       list_sort(list(DISTINCT oemsku)) AS skus,
       count(*) AS n_lines,
       count(DISTINCT brand) AS n_brands
FROM price_list
WHERE oemsku IS NOT NULL
GROUP BY search_term
HAVING count(DISTINCT oemsku) > 1
