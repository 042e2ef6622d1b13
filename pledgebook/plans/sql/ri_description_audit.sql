-- Instance hours whose description and line type disagree.
-- uses: service_lines
SELECT
    service,
    account_id,
    line_type,
    coalesce(['neither', 'on_demand', 'reserved', 'both'][1 + says_on_demand::INT + 2 * says_reserved::INT], 'neither')
        AS described_as,
    count(*) AS row_count,
    coalesce(sum(usage_amount), 0)::DOUBLE AS usage_hours,
    min(description) AS example
FROM service_lines
WHERE instance_type <> ''
    AND described_as <> CASE line_type WHEN 'Usage' THEN 'on_demand' WHEN 'DiscountedUsage' THEN 'reserved' END
GROUP BY ALL
