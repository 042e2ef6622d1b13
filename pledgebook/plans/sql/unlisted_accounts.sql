-- Accounts outside the roster with fee lines or reservation advice.
-- uses: lines, roster, reservation_details
WITH records (source, account_id) AS (
    SELECT 'cache_ri', account_id FROM reservation_details WHERE is_reported AND service_name = 'Amazon ElastiCache'
    UNION ALL
    SELECT 'database_ri', account_id
    FROM reservation_details
    WHERE is_reported AND service_name = 'Amazon Relational Database Service'
    UNION ALL
    SELECT if(line_type = 'RIFee', 'ri_fee', 'sp_fee'), account_id
    FROM lines
    WHERE is_fee AND billing_period >= '2023-10-01'
)
SELECT source, account_id, count(*) AS record_count
FROM records
ANTI JOIN roster USING (account_id)
WHERE account_id <> ''
GROUP BY ALL
