-- The details of all reservation recommendation responses.
-- uses: reservation_details
SELECT
    response_id, group_pos, pos, service_name, generated_at, account_id,
    coalesce(node_type, database_type) AS instance_type,
    coalesce(cache_engine, database_engine) AS engine,
    utilization_pct, quantity, normalized_units, monthly_savings, break_even_months
FROM reservation_details
