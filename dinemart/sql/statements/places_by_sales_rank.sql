-- The places of every cuisine whose sales from :start to :end have a rank from :first_rank to :last_rank.
-- Equal totals share a rank. The different totals are ranked, so a huge tie is one row in the window.
WITH totals AS (
    SELECT placeid, carried_cents(sum(cents.high), sum(cents.low)) AS cents
    FROM typed_visits
    WHERE visitdt >= :start AND visitdt <= :end
    GROUP BY placeid
),
sales AS (
    SELECT cuisine, placeid, cents
    FROM totals JOIN place_cuisines USING (placeid)
),
-- Up to rank 1000 Spark cuts each task's share of a cuisine by itself, and leaves this step out.
shares AS (
    SELECT *, row_number() OVER (PARTITION BY cuisine, pmod(hash(cents), 256) ORDER BY cents DESC) AS rank_in_share
    FROM (SELECT DISTINCT cuisine, cents FROM sales)
),
levels AS (
    SELECT cuisine, cents, row_number() OVER (PARTITION BY cuisine ORDER BY cents DESC) AS sales_rank
    FROM shares
    WHERE :last_rank <= 1000 OR rank_in_share <= :last_rank
)
SELECT cuisine, placeid, in_currency(cents) AS total_sales, sales_rank
FROM sales JOIN levels USING (cuisine, cents)
WHERE sales_rank >= :first_rank AND sales_rank <= :last_rank
