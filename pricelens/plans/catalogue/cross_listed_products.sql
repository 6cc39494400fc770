SELECT url, list_sort(list(DISTINCT place)) AS places, arg_min(place, line_no) AS first_place, count(*) AS n_lines
FROM (SELECT url, line_no, category_name || ' > ' || sub_category AS place FROM catalogue_rows)
WHERE url IS NOT NULL AND place IS NOT NULL
GROUP BY url
HAVING count(DISTINCT place) > 1
