SELECT line_no, category_name, sub_category, product_name, url
FROM catalogue_rows AS listed
WHERE NOT EXISTS (SELECT 1 FROM product_rows AS done WHERE done.url IS NOT DISTINCT FROM listed.url)
