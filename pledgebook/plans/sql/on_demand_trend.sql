-- The least-squares line through each account's 60 days.
-- uses: daily_uncovered
SELECT
    account_id,
    avg(spend::DOUBLE) AS mean_daily_spend,
    regr_slope(spend, day) AS slope_per_day,
    regr_intercept(spend, day) AS intercept,
    if(min(spend) = max(spend), NULL, regr_r2(spend, day)) AS r_squared
FROM daily_uncovered
WHERE day >= 0
GROUP BY account_id
HAVING max(spend) > 0
