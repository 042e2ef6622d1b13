-- Reserved hours bought and used per owning roster account, product and month.
-- uses: reservation_months, roster
SELECT
    account_id,
    product_code,
    usage_month,
    sum(purchased)::DOUBLE AS purchased_hours,
    sum(used)::DOUBLE AS used_hours,
    sum(purchased - used)::DOUBLE AS unused_hours,
    100 * sum(used) / nullif(sum(purchased), 0) AS utilization_pct
FROM reservation_months
SEMI JOIN roster USING (account_id)
GROUP BY ALL
