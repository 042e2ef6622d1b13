-- Database advice for roster accounts.
-- uses: roster, reservation_details
SELECT
    generated_at, account_id, account_name, utilization_pct, database_engine, quantity, normalized_units,
    database_type AS instance_type, monthly_savings, break_even_months
FROM reservation_details
JOIN roster USING (account_id)
WHERE is_reported AND service_name = 'Amazon Relational Database Service'
