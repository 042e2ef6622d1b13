-- The distinct active commitments of roster accounts.
-- uses: fee_terms
SELECT DISTINCT * EXCLUDE (account_name, same_option) FROM fee_terms
