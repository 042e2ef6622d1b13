-- The offers on sale, with the rank of the best level among 1440 hours.
SELECT
    plan_type,
    term_years,
    payment_option,
    (1 - discount)::DOUBLE AS price,
    ceil(discount * 1440)::INT AS best_rank,
    term_years = 1 AND payment_option = 'ALL_UPFRONT' AS is_standard
FROM discount_rates
WHERE discount > 0 AND discount < 1
