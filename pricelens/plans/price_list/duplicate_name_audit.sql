WITH names AS (
    SELECT 'before' AS stage, description AS name FROM price_list
    UNION ALL
    SELECT 'after',
           CASE WHEN count(*) OVER (PARTITION BY description) > 1 THEN description || ' - ' || oemsku
                ELSE description END
    FROM price_list
)
SELECT stage, name, count(*) AS n_rows
FROM names
WHERE name IS NOT NULL
GROUP BY stage, name
HAVING count(*) > 1
