-- Pools with both idle reserved units and on-demand units.
-- uses: lines
WITH pooled AS (
    SELECT *, coalesce(usage_amount * normalization_factor, 0) AS units
    FROM lines
    WHERE billing_period IS NOT NULL AND payer_account_id <> '' AND product_code <> '' AND instance_family <> ''
), reservations AS (
    SELECT
        payer_account_id, billing_period, product_code, instance_family, reservation_arn,
        greatest(sum(CASE line_type WHEN 'RIFee' THEN units WHEN 'DiscountedUsage' THEN -units END), 0) AS idle
    FROM pooled
    WHERE reservation_arn IS NOT NULL
    GROUP BY ALL
), idle AS (
    SELECT payer_account_id, billing_period, product_code, instance_family, sum(idle) AS idle_units
    FROM reservations
    GROUP BY ALL
), on_demand AS (
    SELECT payer_account_id, billing_period, product_code, instance_family, sum(units) AS on_demand_units
    FROM pooled
    WHERE line_type = 'Usage' AND says_on_demand
    GROUP BY ALL
)
SELECT *, least(idle_units, on_demand_units) AS movable_units
FROM idle
JOIN on_demand USING (payer_account_id, billing_period, product_code, instance_family)
WHERE idle_units > 1e-6 AND on_demand_units > 1e-6
