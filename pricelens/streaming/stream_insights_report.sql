SELECT category_name, sub_category,
       count(*) AS n_rows,
       count(*) FILTER (stock_status LIKE '%In Stock%' AND stock_status NOT LIKE '%Not In Stock%') AS n_available
FROM product_rows
GROUP BY GROUPING SETS ((category_name, sub_category), ())
HAVING grouping(category_name) = 1 OR (category_name IS NOT NULL AND sub_category IS NOT NULL)
