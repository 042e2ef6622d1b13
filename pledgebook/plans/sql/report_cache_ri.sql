-- Cache advice for roster accounts.
-- uses: roster, reservation_details
SELECT
    generated_at, account_id, account_name, utilization_pct, node_type, quantity, normalized_units, cache_engine,
    monthly_savings, break_even_months
FROM reservation_details
JOIN roster USING (account_id)
WHERE is_reported AND service_name = 'Amazon ElastiCache'
