-- Every billing row with its labels.
-- uses: lines
SELECT
    line_id,
    delivered_at,
    purchase_option,
    coalesce(commitment_arn, '') AS commitment_arn,
    expires_at,
    if(
        product_code = 'AWSElementalMediaLive',
        string_split(description, 'reserved')[2],
        if(plan_arn IS NULL, string_split(description, ',')[2], instance_type)
    ) AS fee_instance_type,
    if(
        line_type = 'Usage' AND product_code = 'AmazonEC2' AND contains(usage_type, 'Spot'),
        string_split(description, ' ')[1],
        instance_type
    ) AS usage_instance_type,
    if(
        billing_entity = 'AWS Marketplace' AND NOT contains(line_type, 'Discount'),
        product_name,
        if(service_code = '', product_code, service_code)
    ) AS service,
    if(side IS NULL, '', term) AS term,
    if(side IS NULL, '', offering) AS offering,
    if(side IS NULL, '', payment) AS payment
FROM lines
