-- The instance hours of roster accounts, by what their description says.
-- uses: service_lines, roster
SELECT *, if(says_reserved, usage_amount, 0) AS reserved, if(says_on_demand, usage_amount, 0) AS on_demand
FROM service_lines
SEMI JOIN roster USING (account_id)
WHERE says_reserved OR says_on_demand
