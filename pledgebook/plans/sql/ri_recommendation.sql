-- The best number of instances to reserve per series.
-- uses: sized_series, service_lines
WITH shares AS (
    SELECT
        *,
        (epoch_us(least(usage_end, '2024-01-31')) - epoch_us(greatest(usage_start, '2023-12-02')))
            / (epoch_us(usage_end) - epoch_us(usage_start)) AS share
    FROM service_lines
    WHERE line_type = 'Usage' AND says_on_demand AND usage_end > usage_start
), prices AS (
    SELECT
        service, account_id, region, instance_type, engine,
        coalesce(sum(list_cost * share), 0) AS cost,
        sum(usage_amount * share) AS amount,
        max(normalization_factor) AS factor
    FROM shares
    WHERE share > 0
    GROUP BY ALL
)
SELECT
    service, account_id, region, instance_type, engine,
    level::BIGINT AS quantity,
    level * factor AS normalized_units,
    utilization_pct,
    cost / amount * savings * 730 / 1440 AS monthly_savings,
    12 * price * 1440 * level / covered AS break_even_months
FROM sized_series
JOIN prices ON series = [service, account_id, region, instance_type, engine]
WHERE kind = 'instances' AND is_standard AND level > 0 AND amount > 0
