-- The daily buckets of all plan utilization responses.
SELECT
    response_id,
    pos,
    account_id,
    fetched_at,
    start_date + pos AS usage_date,
    try_cast(bucket ->> '$.Utilization.TotalCommitment' AS DOUBLE) AS total_commitment,
    try_cast(bucket ->> '$.Utilization.UsedCommitment' AS DOUBLE) AS used_commitment
FROM (
    SELECT *, unnest(buckets) AS bucket, generate_subscripts(buckets, 1)::INT - 1 AS pos
    FROM (
        SELECT *, try_cast(response_json AS JSON) -> '$.SavingsPlansUtilizationsByTime[*]' AS buckets
        FROM sp_utilization_responses
    )
)
