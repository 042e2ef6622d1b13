-- Every payer's turns played through one at a time.
-- uses: read_sp_recommendations
WITH RECURSIVE latest AS (
    SELECT
        payer_account_id,
        account_id,
        recommended_hourly_commitment::DECIMAL(24, 10) * 8760 AS price,
        estimated_savings::DECIMAL(24, 10) AS savings
    FROM read_sp_recommendations AS details
    JOIN sp_recommendation_responses USING (response_id)
    WHERE details.plan_type = 'COMPUTE_SP' AND details.fetched_at::DATE = '2024-01-31' AND account_id <> ''
    QUALIFY row_number() OVER (PARTITION BY payer_account_id, account_id ORDER BY response_id DESC, pos DESC) = 1
), candidates AS (
    SELECT * FROM latest WHERE price > 0 AND savings > 0
), turns AS (
    SELECT own.*, count(*) AS turn_no
    FROM candidates AS own
    JOIN candidates AS other USING (payer_account_id)
    WHERE (own.savings * other.price, other.account_id) <= (other.savings * own.price, own.account_id)
    GROUP BY ALL
), played (payer_account_id, turn_no, bought, budget_left) AS (
    SELECT payer_account_id, 0::BIGINT, false, sum(price * 0.5) FROM candidates GROUP BY payer_account_id
    UNION ALL
    SELECT turns.payer_account_id, turns.turn_no, price <= budget_left, budget_left - if(price <= budget_left, price, 0)
    FROM played
    JOIN turns ON turns.payer_account_id = played.payer_account_id AND turns.turn_no = played.turn_no + 1
)
SELECT
    payer_account_id,
    account_id,
    turn_no,
    price::DOUBLE AS upfront_price,
    savings::DOUBLE AS estimated_savings,
    bought,
    budget_left::DOUBLE AS budget_left
FROM turns
JOIN played USING (payer_account_id, turn_no)
