WITH lines AS (
    SELECT 'catalogue' AS source, category_name, sub_category FROM catalogue_rows
    UNION ALL
    SELECT 'products', category_name, sub_category FROM product_rows
)
SELECT source, category_name, sub_category, count(*) AS n_rows
FROM lines
WHERE category_name IS NOT NULL AND sub_category IS NOT NULL
GROUP BY source, category_name, sub_category
UNION ALL
SELECT 'catalogue', NULL, NULL, count(*) FROM catalogue_rows
UNION ALL
SELECT 'products', NULL, NULL, count(*) FROM product_rows
