-- Roster accounts numbered in the order of their first lines.
-- uses: roster
SELECT account_id, account_name, row_number() OVER (ORDER BY first_line) AS pos FROM roster
