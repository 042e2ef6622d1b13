-- Every detail of the saved reservation recommendations, with its JSON.
WITH groups AS (
    SELECT *, unnest(items) AS recommendation, generate_subscripts(items, 1) - 1 AS group_pos
    FROM (
        SELECT *, try_cast(response_json AS JSON) AS body, body -> '$.Recommendations[*]' AS items
        FROM ri_recommendation_responses
    )
), details AS (
    SELECT *, unnest(listed) AS detail, generate_subscripts(listed, 1) - 1 AS pos
    FROM (SELECT *, recommendation -> '$.RecommendationDetails[*]' AS listed FROM groups)
)
SELECT
    response_id,
    group_pos::INT AS group_pos,
    pos::INT AS pos,
    service_name,
    fetched_at::DATE = '2024-01-31' AND group_pos = 0 AS is_reported,
    try_cast(
        regexp_replace(body ->> '$.Metadata.GenerationTimestamp', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP
    ) AS generated_at,
    detail ->> 'AccountId' AS account_id,
    detail ->> '$.InstanceDetails.ElastiCacheInstanceDetails.NodeType' AS node_type,
    detail ->> '$.InstanceDetails.ElastiCacheInstanceDetails.ProductDescription' AS cache_engine,
    detail ->> '$.InstanceDetails.RDSInstanceDetails.InstanceType' AS database_type,
    detail ->> '$.InstanceDetails.RDSInstanceDetails.DatabaseEngine' AS database_engine,
    try_cast(detail ->> 'AverageUtilization' AS DOUBLE) AS utilization_pct,
    try_cast(detail ->> 'RecommendedNumberOfInstancesToPurchase' AS DOUBLE) AS quantity,
    try_cast(detail ->> 'RecommendedNormalizedUnitsToPurchase' AS DOUBLE) AS normalized_units,
    try_cast(detail ->> 'EstimatedMonthlySavingsAmount' AS DOUBLE) AS monthly_savings,
    try_cast(detail ->> 'EstimatedBreakEvenInMonths' AS DOUBLE) AS break_even_months
FROM details
