-- Cache and database lines, once for each service that their product code names.
-- uses: lines
SELECT *, 'AmazonElastiCache' AS service, cache_engine AS engine
FROM lines
WHERE contains(product_code, 'AmazonElastiCache')
UNION ALL
SELECT *, 'RDS', database_engine
FROM lines
WHERE contains(product_code, 'RDS')
