-- The rank and decile of each ratable policy in the book, and its decile in its region.
-- uses: rated_policies
SELECT *,
       greatest(ceil(10 * (risk_rank - 1) / greatest(risks - 1, 1)), 1)::INT AS decile,
       greatest(ceil(10 * (local_rank - 1) / greatest(local_risks - 1, 1)), 1)::INT AS local_decile
FROM (
    SELECT *,
           count(*) OVER () AS risks,
           row_number() OVER (PARTITION BY region_code ORDER BY risk_rank) AS local_rank,
           count(*) OVER (PARTITION BY region_code) AS local_risks
    FROM (
        SELECT *,
               row_number() OVER (
                   ORDER BY selected_pure_premium, policy_id, exposure, claim_nb, claim_amount
               ) AS risk_rank
        FROM rated_policies
    )
)
