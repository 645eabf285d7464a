-- uses: clean_customers
WITH RECURSIVE accounts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS mailbox,
        [lower(trim(v, ' ')) FOR v IN [name, address, city]] AS home,
        count(*) OVER (PARTITION BY mailbox) AS sharing
    FROM clean_customers
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM accounts a JOIN accounts b USING (mailbox)
    WHERE a.sharing <= 10
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (home)
), reached AS (
    SELECT here AS customer_id, there FROM links
    UNION
    SELECT customer_id, links.there FROM reached JOIN links ON links.here = reached.there
)
SELECT customer_id, min(there) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
