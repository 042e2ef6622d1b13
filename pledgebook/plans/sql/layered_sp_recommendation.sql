-- Instance plans first, then a compute plan for each hour's remainder.
-- uses: line_hours, offers, sized_series
WITH uncovered AS (
    SELECT * FROM line_hours WHERE in_window AND is_uncovered AND account_id <> ''
), bought AS (
    SELECT * FROM sized_series WHERE kind = 'family' AND is_standard AND level > 1e-6
), parts (account_id, hour, demand) AS (
    SELECT account_id, hour, greatest(sum(cost), 0) FROM uncovered GROUP BY ALL
    UNION ALL
    SELECT account_id, hour, -least(greatest(sum(cost), 0), level)
    FROM uncovered
    JOIN bought ON series = [account_id, instance_family, region]
    WHERE service_code = 'AmazonEC2'
    GROUP BY account_id, series, level, hour
), remainders AS (
    SELECT account_id, 'COMPUTE_SP' AS plan_type, list_sort(list_resize(list(remainder), 1440, 0)) AS demands
    FROM (SELECT account_id, hour, greatest(sum(demand), 0) AS remainder FROM parts GROUP BY ALL)
    GROUP BY account_id
), second_layer AS (
    SELECT account_id, demands, price, demands[best_rank] AS level
    FROM remainders
    JOIN offers USING (plan_type)
    WHERE is_standard
), first_layer AS (
    SELECT series[1] AS account_id, sum(price * level) AS commitment, sum(savings) AS savings FROM bought GROUP BY ALL
)
SELECT
    account_id,
    coalesce(commitment, 0) AS instance_commitment,
    coalesce(savings, 0) AS instance_savings,
    price * level AS compute_commitment,
    list_sum(list_transform(demands, lambda demand: least(demand, level))) - 1440 * price * level AS compute_savings,
    instance_savings + compute_savings AS total_savings
FROM second_layer
LEFT JOIN first_layer USING (account_id)
WHERE commitment IS NOT NULL OR level > 1e-6
