-- The mean hours between each user's visits on :day, or :single_visit for a user with only one.
-- The gaps add up to the time from the first visit to the last, so nothing has to be sorted.
WITH days AS (
    SELECT userid, count(visit_second) AS visits, max(visit_second) - min(visit_second) AS span
    FROM typed_visits
    WHERE visitdt = :day AND userid IS NOT NULL
    GROUP BY userid
)
SELECT
    userid,
    CASE
        WHEN visits = 1 THEN :single_visit
        ELSE double(round(CAST(span AS DECIMAL(12, 0)) / (3600 * (visits - 1)), 2))
    END AS avg_hours
FROM days
WHERE visits > 0
