-- One row per roster account, under its last name.
SELECT account_id, coalesce(account_name, '') AS account_name, min(line_no) OVER (PARTITION BY account_id) AS first_line
FROM account_roster
WHERE account_id <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY account_id)
