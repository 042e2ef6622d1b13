-- Reserved hours bought and used per reservation.
-- uses: reservation_months
SELECT
    product_code,
    reservation_arn,
    account_id,
    sum(purchased)::DOUBLE AS purchased_hours,
    sum(used)::DOUBLE AS used_hours,
    sum(purchased - used)::DOUBLE AS unused_hours,
    100 * sum(used) / nullif(sum(purchased), 0) AS utilization_pct
FROM reservation_months
GROUP BY ALL
