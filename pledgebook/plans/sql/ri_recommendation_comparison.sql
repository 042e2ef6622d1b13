-- The provider's instance counts, from each request's last answer with details, against the computed ones.
-- uses: reservation_details, ri_recommendation
WITH answers AS (
    SELECT account_id, coalesce(node_type, database_type) AS instance_type, quantity
    FROM reservation_details
    JOIN ri_recommendation_responses USING (response_id, service_name)
    WHERE fetched_at::DATE = '2024-01-31'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY payer_account_id, service_name, page_no)
), quantities (account_id, instance_type, theirs, ours) AS (
    SELECT *, NULL FROM answers WHERE account_id <> '' AND instance_type <> '' AND quantity IS NOT NULL
    UNION ALL
    SELECT account_id, instance_type, NULL, quantity FROM ri_recommendation
)
SELECT
    account_id,
    instance_type,
    sum(theirs) AS provider_quantity,
    sum(ours)::DOUBLE AS computed_quantity,
    CASE
        WHEN provider_quantity - computed_quantity > computed_quantity / 10 + 1e-6 THEN 'provider_higher'
        WHEN computed_quantity - provider_quantity > computed_quantity / 10 + 1e-6 THEN 'provider_lower'
        WHEN provider_quantity IS NULL THEN 'computed_only'
        WHEN computed_quantity IS NULL THEN 'provider_only'
        ELSE 'agree'
    END AS verdict
FROM quantities
GROUP BY account_id, instance_type
