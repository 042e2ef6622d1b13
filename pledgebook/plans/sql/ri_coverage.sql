-- Reservation coverage per service, region and roster account.
-- uses: classified_hours
SELECT
    service,
    region,
    account_id,
    sum(reserved)::DOUBLE AS reserved_hours,
    sum(on_demand)::DOUBLE AS on_demand_hours,
    round(round(
        if(reserved_hours = 0, 0, if(
            on_demand_hours = 0, 100, 100 * sum(reserved) / nullif(sum(reserved) + sum(on_demand), 0)
        )),
        11
    ))::BIGINT AS coverage_pct,
    round(sum(unblended_cost))::BIGINT AS on_demand_cost
FROM classified_hours
WHERE usage_end BETWEEN '2023-12-02' AND '2024-01-31'
GROUP BY service, region, account_id
