SELECT line_no, brand, oemsku, description, unit_cost, list_price,
       CASE WHEN count(*) OVER (PARTITION BY description) > 1 THEN description || ' - ' || oemsku
            ELSE description END AS modified_name
FROM price_list
