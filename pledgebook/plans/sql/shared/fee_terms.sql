-- Each unexpired fee line of a roster account, paired with every line that can state its terms.
-- uses: lines, roster
SELECT
    fee.purchase_option,
    CASE
        WHEN fee.purchase_option = 'SavingsPlan' THEN 'SavingsPlan'
        WHEN fee.billing_entity = 'AWS Marketplace' THEN 'Reserved ' || fee.product_name
        ELSE 'Reserved ' || if(fee.service_code = '', fee.product_code, fee.service_code)
    END || ' ' || partner.offering AS commitment_type,
    commitment_arn,
    billing_period,
    payer_account_id,
    account_id,
    CASE
        WHEN fee.product_code = 'AWSElementalMediaLive' THEN string_split(fee.description, 'reserved')[2]
        WHEN fee.purchase_option = 'Reserved' THEN string_split(fee.description, ',')[2]
        ELSE fee.instance_type
    END AS instance_type,
    fee.expires_at,
    partner.term,
    partner.offering,
    partner.payment,
    account_name,
    coalesce(partner.purchase_option = fee.purchase_option, true) AS same_option
FROM lines AS fee
JOIN roster USING (account_id)
LEFT JOIN lines AS partner USING (commitment_arn, billing_period, account_id, payer_account_id)
WHERE fee.is_fee AND billing_period >= '2023-10-01' AND fee.expires_at >= '2024-01-31'
