-- One row per on-demand line and clock hour that it overlaps, with the share of the line in that hour.
-- uses: lines
SELECT
    *,
    (epoch_us(least(usage_end, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(usage_start, hour)))
        / (epoch_us(usage_end) - epoch_us(usage_start)) AS share,
    coalesce(list_cost::DOUBLE, 0) * share AS cost,
    coalesce(usage_amount::DOUBLE, 0) * share AS amount,
    hour >= '2023-12-02' AND hour < '2024-01-31' AS in_window
FROM (
    SELECT *, unnest(range(date_trunc('hour', usage_start), usage_end, INTERVAL 1 HOUR)) AS hour
    FROM lines
    WHERE line_type = 'Usage' AND usage_end > usage_start
)
