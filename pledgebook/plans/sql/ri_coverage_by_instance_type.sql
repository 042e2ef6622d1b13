-- Reservation coverage per service, instance type and region.
-- uses: classified_hours
SELECT
    service,
    instance_type,
    region,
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
WHERE starts_in_window
GROUP BY service, instance_type, region
