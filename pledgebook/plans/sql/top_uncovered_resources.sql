-- Each roster account's five resources with most uncovered spend.
-- uses: lines, roster
SELECT
    account_id,
    resource_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, resource_id))::INT AS spend_rank,
    spend::DOUBLE AS on_demand_spend,
    active_days,
    100 * spend / sum(spend) OVER (PARTITION BY account_id) AS share_pct
FROM (
    SELECT account_id, resource_id, sum(list_cost) AS spend, count(DISTINCT usage_start::DATE) AS active_days
    FROM lines
    SEMI JOIN roster USING (account_id)
    WHERE is_uncovered AND resource_id <> '' AND starts_in_window
    GROUP BY ALL
    HAVING spend > 0
)
QUALIFY spend_rank <= 5
