-- uses: known_claims
SELECT region_code,
       row_number() OVER (PARTITION BY region_code ORDER BY claim_amount DESC, policy_id)::INT
           AS claim_rank,
       policy_id, claim_amount, greatest(claim_amount - 200000, 0) AS excess_amount
FROM known_claims JOIN (SELECT DISTINCT policy_id, region_code FROM policies) USING (policy_id)
WHERE claim_amount > 0
QUALIFY claim_rank <= 10
