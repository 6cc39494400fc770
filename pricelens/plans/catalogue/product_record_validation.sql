WITH typed AS (
    SELECT *,
           try_cast(regexp_replace(msrp_price, '[^0-9.]', '', 'g') AS DOUBLE) AS msrp,
           try_cast(regexp_replace(our_price, '[^0-9.]', '', 'g') AS DOUBLE) AS retail,
           try_cast(regexp_replace(your_price, '[^0-9.]', '', 'g') AS DOUBLE) AS dealer
    FROM product_rows
)
SELECT line_no, url, msrp, retail, dealer,
       coalesce(stock_status LIKE '%In Stock%' AND stock_status NOT LIKE '%Not In Stock%', false) AS available,
       CASE WHEN coalesce(url, '') = '' THEN 'no_url'
            WHEN coalesce(product_number, '') = '' THEN 'no_number'
            WHEN coalesce(retail, 0) = 0 THEN 'no_price'
            WHEN retail > msrp THEN 'above_msrp'
            WHEN retail < dealer THEN 'below_dealer' END AS problem
FROM typed
