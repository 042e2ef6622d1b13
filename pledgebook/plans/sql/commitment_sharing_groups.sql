-- Connected accounts, found by listing everything that each account can reach.
-- uses: lines
WITH RECURSIVE memberships AS (
    SELECT DISTINCT account_id, commitment_arn FROM lines WHERE account_id <> '' AND commitment_arn IS NOT NULL
), reach (account_id, reached) AS (
    SELECT account_id, account_id FROM memberships
    UNION
    SELECT reach.account_id, other.account_id
    FROM reach
    JOIN memberships AS own ON own.account_id = reach.reached
    JOIN memberships AS other USING (commitment_arn)
), accounts AS (
    SELECT account_id, min(reached) AS group_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT account_id) AS account_count, count(DISTINCT commitment_arn) AS commitment_count
    FROM accounts
    JOIN memberships USING (account_id)
    GROUP BY ALL
)
SELECT * FROM accounts JOIN sizes USING (group_id)
