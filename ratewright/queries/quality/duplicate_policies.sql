-- uses: known_policies
SELECT policy_id, count(*) AS row_count, count(*) - count(DISTINCT policy_id) AS surplus_rows,
       count(DISTINCT record) AS versions
FROM known_policies record
GROUP BY policy_id
HAVING surplus_rows > 0
