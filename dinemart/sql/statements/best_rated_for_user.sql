-- The :n best-rated places of the favourite cuisine of :userid; none if there is no favourite.
-- If :unvisited is true, the places where the user has ever been are left out.
WITH favourite AS (
    SELECT get(favcuisine, 0) AS cuisine FROM user_dim WHERE userid = :userid
),
candidates AS (
    SELECT placeid FROM place_cuisines LEFT SEMI JOIN favourite USING (cuisine)
),
excluded AS (
    SELECT DISTINCT placeid FROM visit_fact WHERE :unvisited AND userid = :userid
),
best AS (
    SELECT placeid, avg_rating
    FROM place_ratings
    LEFT SEMI JOIN candidates USING (placeid)
    LEFT ANTI JOIN excluded USING (placeid)
    ORDER BY avg_rating DESC NULLS LAST, placeid
    LIMIT :n
)
SELECT *, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, placeid) AS rating_rank FROM best
