-- Each resource's total (t) and on-demand (o) list cost in both halves of the window, and the effects they make up.
-- uses: lines
WITH resources AS (
    SELECT
        account_id,
        product_code,
        coalesce(sum(list_cost) FILTER (usage_start < '2024-01-01'), 0)::DOUBLE AS t0,
        coalesce(sum(list_cost) FILTER (usage_start >= '2024-01-01'), 0)::DOUBLE AS t1,
        coalesce(sum(list_cost) FILTER (usage_start < '2024-01-01' AND NOT is_covered), 0)::DOUBLE AS o0,
        coalesce(sum(list_cost) FILTER (usage_start >= '2024-01-01' AND NOT is_covered), 0)::DOUBLE AS o1
    FROM lines
    WHERE is_usage AND starts_in_window AND account_id <> '' AND product_code <> ''
        AND NOT contains(coalesce(usage_type, ''), 'Spot')
    GROUP BY account_id, product_code, nullif(resource_id, '')
)
SELECT
    account_id,
    product_code,
    sum(o0) AS previous_spend,
    sum(o1) AS current_spend,
    sum(if(t0 <= 0 AND t1 > 0, o1 - o0, 0)) AS new_effect,
    sum(if(t1 <= 0, o1 - o0, 0)) AS ended_effect,
    sum(if(t0 > 0 AND t1 > 0, (t1 - t0) * o0 / t0, 0)) AS usage_effect,
    sum(if(t0 > 0 AND t1 > 0, o1 - t1 * o0 / t0, 0)) AS coverage_effect
FROM resources
GROUP BY ALL
