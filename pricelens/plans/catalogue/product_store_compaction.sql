SELECT line_no, category_name, sub_category, product_name, product_number,
       msrp_price, our_price, your_price, stock_status, url,
       count(*) OVER (PARTITION BY url) AS n_versions
FROM product_rows
WHERE url IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY url)
