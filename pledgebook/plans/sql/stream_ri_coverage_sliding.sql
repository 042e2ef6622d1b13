-- Reservation coverage in seven-day windows, from the rows delivered in time.
-- uses: classified_hours
SELECT
    service,
    account_id,
    usage_end::DATE - age::INT AS window_start,
    coalesce(sum(reserved), 0)::DOUBLE AS reserved_hours,
    coalesce(sum(on_demand), 0)::DOUBLE AS on_demand_hours,
    100 * reserved_hours / nullif(reserved_hours + on_demand_hours, 0) AS coverage_pct
FROM (SELECT *, unnest(range(7)) AS age FROM classified_hours WHERE delivered_at <= usage_end + INTERVAL 72 HOUR)
GROUP BY service, account_id, window_start
