-- Days far above the median of the 28 before them.
-- uses: daily_uncovered
WITH histories AS (
    SELECT
        *,
        list_sort(list(spend::DECIMAL(28, 12)) OVER (
            PARTITION BY account_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        )) AS past
    FROM daily_uncovered
), centred AS (
    SELECT *, (past[14] + past[15]) * 0.5 AS middle FROM histories WHERE day >= 0
), spread AS (
    SELECT *, list_sort([abs(value - middle) FOR value IN past]) AS gaps, (gaps[14] + gaps[15]) * 0.5 AS typical_gap
    FROM centred
)
SELECT account_id, usage_date, spend::DOUBLE AS spend, middle::DOUBLE AS baseline, typical_gap::DOUBLE AS deviation
FROM spread
WHERE spend - middle > greatest(5 * typical_gap, middle, 10)
