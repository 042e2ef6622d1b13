-- Plan commitment and its use per roster account and day.
-- uses: lines, roster
SELECT
    account_id,
    usage_start::DATE AS usage_date,
    coalesce(sum(plan_amount), 0)::DOUBLE AS total_commitment,
    coalesce(sum(plan_used), 0)::DOUBLE AS used_commitment,
    sum(coalesce(plan_amount, 0) - coalesce(plan_used, 0))::DOUBLE AS unused_commitment,
    100 * used_commitment / nullif(total_commitment, 0) AS utilization_pct
FROM lines
SEMI JOIN roster USING (account_id)
WHERE line_type = 'SavingsPlanRecurringFee' AND starts_in_window
GROUP BY account_id, usage_date
