-- Every kind of demand series with all of its 1440 hours listed, sized under each offer of its plan type.
-- uses: line_hours, offers
WITH window_hours AS (
    SELECT * FROM line_hours WHERE in_window AND account_id <> ''
), contributions (kind, plan_type, series, hour, demand) AS (
    SELECT 'account', 'COMPUTE_SP', [account_id], hour, cost FROM window_hours WHERE is_uncovered
    UNION ALL
    SELECT 'payer', 'COMPUTE_SP', [payer_account_id], hour, cost FROM window_hours WHERE is_uncovered
    UNION ALL
    SELECT 'member', 'COMPUTE_SP', [payer_account_id, account_id], hour, cost FROM window_hours WHERE is_uncovered
    UNION ALL
    SELECT 'family', 'EC2_INSTANCE_SP', [account_id, instance_family, region], hour, cost
    FROM window_hours
    WHERE is_uncovered AND service_code = 'AmazonEC2'
    UNION ALL
    SELECT 'instances', 'RESERVED', ['AmazonElastiCache', account_id, region, instance_type, cache_engine], hour, amount
    FROM window_hours
    WHERE says_on_demand AND contains(product_code, 'AmazonElastiCache')
    UNION ALL
    SELECT 'instances', 'RESERVED', ['RDS', account_id, region, instance_type, database_engine], hour, amount
    FROM window_hours
    WHERE says_on_demand AND contains(product_code, 'RDS')
    UNION ALL
    SELECT
        'units', 'RESERVED', [account_id, region, instance_family, database_engine], hour, amount * normalization_factor
    FROM window_hours
    WHERE says_on_demand AND contains(product_code, 'RDS')
), hourly AS (
    SELECT kind, plan_type, series, hour, greatest(sum(demand), 0) AS total
    FROM contributions
    WHERE len(list_filter(series, lambda part: part <> '')) = len(series)
    GROUP BY ALL
), listed AS (
    SELECT
        kind,
        plan_type,
        series,
        list_sort(list_resize(list(if(plan_type = 'RESERVED', floor(total + 1e-6), total)), 1440, 0)) AS demands
    FROM hourly
    GROUP BY kind, plan_type, series
), levels AS (
    SELECT *, demands[best_rank] AS level FROM listed JOIN offers USING (plan_type)
)
SELECT
    * EXCLUDE (demands),
    list_sum(demands) AS total,
    list_sum(list_transform(demands, lambda demand: least(demand, level))) AS covered,
    covered - 1440 * price * level AS savings,
    100 * covered / (1440 * level) AS utilization_pct
FROM levels
