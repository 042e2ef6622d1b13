-- Unbroken runs of 720 hours or more. A run starts where no earlier interval of the resource reaches.
-- uses: lines
WITH running AS (
    SELECT account_id, resource_id, usage_start, usage_end, list_cost
    FROM lines
    WHERE line_type = 'Usage' AND account_id <> '' AND resource_id <> '' AND usage_amount > 0
        AND usage_end > usage_start AND says_on_demand
), starts AS (
    SELECT DISTINCT account_id, resource_id, usage_start, usage_start AS run_start
    FROM running AS own
    WHERE NOT EXISTS (
        FROM running AS other
        WHERE other.account_id = own.account_id AND other.resource_id = own.resource_id
            AND other.usage_start < own.usage_start AND other.usage_end >= own.usage_start
    )
)
SELECT
    account_id,
    resource_id,
    run_start,
    max(usage_end) AS run_end,
    count(*) AS row_count,
    coalesce(sum(list_cost), 0)::DOUBLE AS list_cost
FROM running
ASOF JOIN starts USING (account_id, resource_id, usage_start)
GROUP BY account_id, resource_id, run_start
HAVING run_end >= run_start + INTERVAL 720 HOUR
