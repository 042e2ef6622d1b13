-- Net savings against the list cost of all usage that a commitment could serve.
-- uses: lines
WITH sums AS (
    SELECT
        payer_account_id,
        billing_period,
        coalesce(sum(list_cost) FILTER (is_usage), 0) AS committable,
        coalesce(sum(list_cost) FILTER (is_covered), 0) AS covered,
        sum(fee) AS cost
    FROM lines
    WHERE payer_account_id <> '' AND billing_period IS NOT NULL AND (
        is_fee OR is_covered OR is_uncovered
        OR is_usage AND says_on_demand AND regexp_matches(product_code, 'AmazonElastiCache|RDS')
    )
    GROUP BY ALL
)
SELECT
    payer_account_id,
    billing_period,
    committable::DOUBLE AS committable_list_cost,
    covered::DOUBLE AS covered_list_cost,
    cost::DOUBLE AS commitment_cost,
    (covered - cost)::DOUBLE AS net_savings,
    100 * covered / nullif(committable, 0) AS coverage_pct,
    100 * (covered - cost) / nullif(committable, 0) AS effective_savings_pct
FROM sums
