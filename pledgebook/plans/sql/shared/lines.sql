-- Billing rows under short names, with exact amounts and the tests that many statements need.
SELECT
    identity_line_item_id AS line_id,
    delivered_at,
    bill_billing_period_start_date AS billing_period,
    line_item_usage_start_date AS usage_start,
    line_item_usage_end_date AS usage_end,
    bill_payer_account_id AS payer_account_id,
    bill_billing_entity AS billing_entity,
    line_item_usage_account_id AS account_id,
    line_item_line_item_type AS line_type,
    line_item_product_code AS product_code,
    line_item_usage_type AS usage_type,
    line_item_resource_id AS resource_id,
    line_item_line_item_description AS description,
    product_servicecode AS service_code,
    product_product_name AS product_name,
    product_region AS region,
    product_instance_type AS instance_type,
    product_database_engine AS database_engine,
    product_deployment_option AS deployment_option,
    instance_family,
    cache_engine,
    normalization_factor,
    nullif(savings_plan_savings_plan_a_r_n, '') AS plan_arn,
    nullif(reservation_reservation_a_r_n, '') AS reservation_arn,
    coalesce(plan_arn, reservation_arn) AS commitment_arn,
    CASE
        WHEN plan_arn IS NOT NULL THEN 'SavingsPlan'
        WHEN reservation_arn IS NOT NULL THEN 'Reserved'
        WHEN contains(usage_type, 'Spot') THEN 'Spot'
        ELSE 'OnDemand'
    END AS purchase_option,
    list_position(['SavingsPlan', 'Reserved'], purchase_option) AS side,
    [savings_plan_purchase_term, pricing_lease_contract_length][side] AS term,
    [savings_plan_offering_type, pricing_offering_class][side] AS offering,
    [savings_plan_payment_option, pricing_purchase_option][side] AS payment,
    try_cast(
        regexp_replace([savings_plan_end_time, reservation_end_time][side], '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP
    ) AS expires_at,
    line_item_usage_amount::VARCHAR::DECIMAL(28, 10) AS usage_amount,
    line_item_unblended_cost::VARCHAR::DECIMAL(28, 10) AS unblended_cost,
    pricing_public_on_demand_cost::VARCHAR::DECIMAL(28, 10) AS list_cost,
    commitment_amount::VARCHAR::DECIMAL(28, 10) AS plan_amount,
    commitment_used::VARCHAR::DECIMAL(28, 10) AS plan_used,
    amortized_upfront_fee::VARCHAR::DECIMAL(28, 10) AS upfront_fee,
    CASE line_type
        WHEN 'SavingsPlanRecurringFee' THEN coalesce(plan_amount, 0)
        WHEN 'RIFee' THEN coalesce(unblended_cost, 0) + coalesce(upfront_fee, 0)
        ELSE 0
    END AS fee,
    line_type IN ('SavingsPlanRecurringFee', 'RIFee') AS is_fee,
    line_type IN ('SavingsPlanCoveredUsage', 'DiscountedUsage') AS is_covered,
    is_covered OR line_type = 'Usage' AS is_usage,
    line_type IN ('Usage', 'SavingsPlanCoveredUsage') AND CASE service_code
        WHEN 'AWSLambda' THEN true
        WHEN 'AmazonEC2' THEN contains(usage_type, 'Box') AND NOT contains(usage_type, 'Spot')
        WHEN 'AmazonECS' THEN contains(usage_type, 'Fargate') AND NOT contains(usage_type, 'Spot')
    END AS is_eligible,
    is_eligible AND line_type = 'Usage' AS is_uncovered,
    contains(description, 'reserved instance applied') AS says_reserved,
    contains(description, 'instance hour (or partial hour)') OR contains(description, 'running') AS says_on_demand,
    usage_start >= '2023-12-02' AND usage_start < '2024-01-31' AS starts_in_window
FROM billing_lines
