-- Daily coverage before and after the deliveries from 2024-01-15, for the groups that they touch.
-- uses: lines
WITH deliveries AS (
    SELECT *, coalesce(list_cost, 0) AS cost, if(is_covered, cost, 0) AS paid, delivered_at < '2024-01-15' AS is_old
    FROM lines
    WHERE is_eligible AND account_id IS NOT NULL AND usage_end IS NOT NULL
)
SELECT
    usage_end::DATE AS usage_date,
    account_id,
    service_code,
    if(bool_or(is_old), 'updated', 'inserted') AS change_type,
    if(bool_or(is_old), greatest(sum(paid) FILTER (is_old), 0), NULL)::DOUBLE AS old_covered_spend,
    (sum(cost) FILTER (is_old))::DOUBLE AS old_total_spend,
    greatest(sum(paid), 0)::DOUBLE AS covered_spend,
    sum(cost)::DOUBLE AS total_spend
FROM deliveries
GROUP BY ALL
HAVING NOT bool_and(is_old)
