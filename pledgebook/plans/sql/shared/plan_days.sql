-- Eligible spend per day, account and service, joined to the part that plans covered.
-- uses: lines
WITH eligible AS (
    SELECT usage_end::DATE AS usage_date, account_id, service_code, line_type, list_cost
    FROM lines
    WHERE is_eligible AND account_id IS NOT NULL AND usage_end IS NOT NULL
), everything AS (
    SELECT usage_date, account_id, service_code, sum(list_cost) AS total FROM eligible GROUP BY ALL
), paid_by_plans AS (
    SELECT usage_date, account_id, service_code, sum(list_cost) AS paid
    FROM eligible
    WHERE line_type <> 'Usage'
    GROUP BY ALL
    HAVING paid > 0
)
SELECT everything.*, coalesce(paid, 0) AS covered
FROM everything
LEFT JOIN paid_by_plans USING (usage_date, account_id, service_code)
