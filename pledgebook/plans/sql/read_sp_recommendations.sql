-- The details of all plan recommendation responses.
SELECT
    response_id,
    pos,
    plan_type,
    fetched_at,
    detail ->> 'AccountId' AS account_id,
    detail ->> '$.SavingsPlansDetails.InstanceFamily' AS instance_family,
    detail ->> '$.SavingsPlansDetails.Region' AS region,
    try_cast(detail ->> 'HourlyCommitmentToPurchase' AS DOUBLE) AS recommended_hourly_commitment,
    try_cast(detail ->> 'EstimatedSavingsAmount' AS DOUBLE) AS estimated_savings,
    try_cast(detail ->> 'EstimatedSavingsPercentage' AS DOUBLE) AS estimated_savings_pct
FROM (
    SELECT *, unnest(details) AS detail, generate_subscripts(details, 1)::INT - 1 AS pos
    FROM (
        SELECT
            *,
            try_cast(response_json AS JSON)
                -> '$.SavingsPlansPurchaseRecommendation.SavingsPlansPurchaseRecommendationDetails[*]' AS details
        FROM sp_recommendation_responses
    )
)
