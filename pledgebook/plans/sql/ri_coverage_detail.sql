-- Reserved and on-demand hours at the finest grain.
-- uses: classified_hours
SELECT
    service,
    strftime(usage_start, '%B %Y') AS billing_month,
    usage_end::DATE AS usage_date,
    region, account_id, instance_type, database_engine, usage_type, deployment_option,
    sum(reserved)::DOUBLE AS reserved_hours,
    sum(on_demand)::DOUBLE AS on_demand_hours,
    sum(unblended_cost)::DOUBLE AS on_demand_cost
FROM classified_hours
WHERE usage_end BETWEEN '2023-12-02' AND '2024-01-31'
GROUP BY ALL
