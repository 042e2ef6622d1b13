-- The entries of all plan lists.
SELECT
    response_id,
    pos,
    payer_account_id,
    fetched_at,
    entry ->> 'savingsPlanArn' AS plan_arn,
    regexp_extract_all(plan_arn, '(?s)savingsplans::(.*?):savingsplan/', 1)[1] AS account_id,
    entry ->> 'state' AS state,
    try_cast(entry ->> 'commitment' AS DOUBLE) AS hourly_commitment
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS pos
    FROM (SELECT *, try_cast(response_json AS JSON) -> '$.savingsPlans[*]' AS entries FROM plan_list_responses)
)
