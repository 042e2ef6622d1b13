-- The best number of size units to reserve per database family.
-- uses: sized_series
SELECT
    series[1] AS account_id,
    series[2] AS region,
    series[3] AS instance_family,
    series[4] AS database_engine,
    level::BIGINT AS normalized_units,
    utilization_pct,
    100 * covered / total AS coverage_pct
FROM sized_series
WHERE kind = 'units' AND is_standard AND level > 0
