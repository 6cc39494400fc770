WITH records AS (
    SELECT category_name, sub_category, stock_status,
           nullif(try_cast(regexp_replace(msrp_price, '[^0-9.]', '', 'g') AS DOUBLE), 0) AS msrp,
           nullif(try_cast(regexp_replace(our_price, '[^0-9.]', '', 'g') AS DOUBLE), 0) AS retail,
           nullif(try_cast(regexp_replace(your_price, '[^0-9.]', '', 'g') AS DOUBLE), 0) AS dealer
    FROM product_rows
    WHERE url IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY url)
)
SELECT category_name, sub_category,
       count(*) AS n_products,
       count(*) FILTER (stock_status LIKE '%In Stock%' AND stock_status NOT LIKE '%Not In Stock%') AS n_available,
       sum(retail) FILTER (msrp IS NOT NULL) / sum(msrp) FILTER (retail IS NOT NULL) AS retail_to_msrp,
       sum(dealer) FILTER (retail IS NOT NULL) / sum(retail) FILTER (dealer IS NOT NULL) AS dealer_to_retail
FROM records
WHERE category_name IS NOT NULL AND sub_category IS NOT NULL
GROUP BY ROLLUP (category_name, sub_category)
HAVING count(*) > 0
