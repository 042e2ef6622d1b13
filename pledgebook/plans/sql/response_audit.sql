-- Responses and their items per table, fetch day and status.
WITH responses (source, fetched_at, response_json, item_path) AS (
    SELECT 'sp_utilization_responses', fetched_at, response_json, '$.SavingsPlansUtilizationsByTime'
    FROM sp_utilization_responses
    UNION ALL
    SELECT
        'sp_recommendation_responses', fetched_at, response_json,
        '$.SavingsPlansPurchaseRecommendation.SavingsPlansPurchaseRecommendationDetails'
    FROM sp_recommendation_responses
    UNION ALL
    SELECT 'ri_recommendation_responses', fetched_at, response_json, NULL FROM ri_recommendation_responses
    UNION ALL
    SELECT 'plan_list_responses', fetched_at, response_json, '$.savingsPlans' FROM plan_list_responses
), graded AS (
    SELECT
        source,
        fetched_at::DATE AS fetch_date,
        try_cast(response_json AS JSON) AS body,
        if(
            item_path IS NULL,
            len(json_extract(body, '$.Recommendations[*].RecommendationDetails[*]')),
            json_array_length(body, item_path)
        ) AS items,
        CASE
            WHEN response_json IS NULL THEN 'missing'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (body ->> 'Error') IS NOT NULL THEN 'error'
            WHEN coalesce(items, 0) = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM responses
)
SELECT source, fetch_date, status, count(*) AS response_count, sum(if(status = 'ok', items, 0))::BIGINT AS item_count
FROM graded
GROUP BY ALL
