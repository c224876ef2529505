-- What diners of each budget spent on each cuisine from :start to :end, given at least :min_visits visits.
WITH stops AS (
    SELECT userid, placeid, count(*) AS visits, sum(cents.high) AS high, sum(cents.low) AS low
    FROM typed_visits
    WHERE visitdt >= :start AND visitdt <= :end
    GROUP BY userid, placeid
),
by_budget AS (
    SELECT placeid, budget, sum(visits) AS visits, sum(high) AS high, sum(low) AS low
    FROM stops JOIN user_dim USING (userid)
    GROUP BY placeid, budget
)
SELECT cuisine, budget, sum(visits) AS visits, in_currency(carried_cents(sum(high), sum(low))) AS total_sales
FROM by_budget JOIN place_cuisines USING (placeid)
GROUP BY cuisine, budget
HAVING sum(by_budget.visits) >= :min_visits
