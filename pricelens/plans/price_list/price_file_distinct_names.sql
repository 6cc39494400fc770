WITH records AS (
    SELECT row_number() OVER (ORDER BY line_no) AS record_no, nullif(brand, '') AS brand, nullif(oemsku, '') AS oemsku,
           nullif(description, '') AS description, unit_cost, list_price
    FROM price_list
), based AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY description) > 1 AND oemsku IS NOT NULL
                   THEN description || ' - ' || oemsku ELSE description END AS base
    FROM records
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY base ORDER BY record_no) AS place FROM based
), tried AS (
    SELECT base, unnest(range(2, n_bearers + 1 + (SELECT count(*) FROM based WHERE base LIKE '% (%)'))) AS number
    FROM (SELECT base, count(*) AS n_bearers FROM based GROUP BY base HAVING count(*) > 1)
), free AS (
    SELECT base, base || ' (' || number || ')' AS name,
           1 + row_number() OVER (PARTITION BY base ORDER BY number) AS place
    FROM tried
    WHERE base || ' (' || number || ')' NOT IN (SELECT base FROM based WHERE base IS NOT NULL)
)
SELECT record_no, brand, oemsku, description, unit_cost, list_price, coalesce(name, base) AS modified_name
FROM placed LEFT JOIN free USING (base, place)
