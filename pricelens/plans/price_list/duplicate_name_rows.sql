WITH counted AS (
    SELECT line_no, oemsku, description, count(*) OVER (PARTITION BY description) AS n_before FROM price_list
), named AS (
    SELECT *, CASE WHEN n_before > 1 THEN description || ' - ' || oemsku ELSE description END AS modified_name
    FROM counted
)
SELECT line_no, oemsku, description, modified_name, n_before, count(*) OVER (PARTITION BY modified_name) AS n_after
FROM named
QUALIFY n_before > 1 OR n_after > 1
