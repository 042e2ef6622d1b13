-- Active reservations with account names.
-- uses: fee_terms
SELECT account_id, account_name, commitment_type, commitment_arn, expires_at, instance_type, term, payment
FROM (SELECT DISTINCT * FROM fee_terms WHERE purchase_option = 'Reserved' AND same_option)
