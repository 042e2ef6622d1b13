-- Hours bought and used per reservation and month of the window, one row per contributing line.
-- uses: lines
WITH months (usage_month, since, until) AS (
    VALUES
        (DATE '2023-12-01', TIMESTAMP '2023-12-02', TIMESTAMP '2024-01-01'),
        (DATE '2024-01-01', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31')
), bought AS (
    SELECT
        product_code,
        reservation_arn,
        account_id,
        usage_month,
        coalesce(usage_amount::DOUBLE, 0) * (epoch_us(least(usage_end, until)) - epoch_us(greatest(usage_start, since)))
            / (epoch_us(usage_end) - epoch_us(usage_start)) AS hours
    FROM lines
    JOIN months ON least(usage_end, until) > greatest(usage_start, since)
    WHERE line_type = 'RIFee' AND product_code <> '' AND reservation_arn IS NOT NULL AND usage_end > usage_start
), entries AS (
    SELECT product_code, reservation_arn, usage_month, hours::DECIMAL(30, 12) AS purchased, 0 AS used FROM bought
    UNION ALL
    SELECT product_code, reservation_arn, usage_month, 0, coalesce(usage_amount, 0)
    FROM lines
    JOIN months ON usage_start >= since AND usage_start < until
    WHERE line_type = 'DiscountedUsage'
)
SELECT *
FROM entries
JOIN (SELECT product_code, reservation_arn, min(account_id) AS account_id FROM bought GROUP BY ALL)
    USING (product_code, reservation_arn)
