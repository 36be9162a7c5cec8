-- uses: known_claims
SELECT policy_id,
       count(*) AS claim_rows,
       sum(greatest(claim_amount, 0)) FILTER (claim_amount IS NOT NULL) AS claim_amount_raw,
       sum(least(greatest(claim_amount, 0), 200000)) FILTER (claim_amount IS NOT NULL)
           AS claim_amount_capped
FROM known_claims
GROUP BY policy_id
