-- Each commitment's last usable fee line, run out month by month.
-- uses: current_lines
WITH commitments AS (
    SELECT
        payer_account_id,
        expires_at,
        unblended_cost AS recurring,
        if(line_type = 'RIFee', upfront_fee, plan_amount - unblended_cost) AS prepaid,
        epoch(usage_end - usage_start) AS billed_seconds
    FROM current_lines
    WHERE is_fee AND expires_at IS NOT NULL AND payer_account_id <> '' AND recurring + prepaid IS NOT NULL
        AND usage_start < '2024-01-31' AND usage_start < usage_end
    QUALIFY row_number() OVER (PARTITION BY commitment_arn ORDER BY usage_start DESC, line_id DESC) = 1
), months AS (
    SELECT
        *,
        epoch(least(month + INTERVAL 1 MONTH, expires_at) - greatest(month, TIMESTAMP '2024-01-31')) AS seconds
    FROM commitments, generate_series(TIMESTAMP '2024-01-01', expires_at, INTERVAL 1 MONTH) AS calendar (month)
)
SELECT
    payer_account_id,
    month::DATE AS schedule_month,
    count(*) AS commitment_count,
    sum(recurring * seconds / billed_seconds) AS recurring_cost,
    sum(prepaid * seconds / billed_seconds) AS prepaid_cost
FROM months
WHERE seconds > 0
GROUP BY ALL
