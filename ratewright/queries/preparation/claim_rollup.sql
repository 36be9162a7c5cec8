-- uses: known_claims
SELECT policy_id, count(*) AS claim_rows, coalesce(sum(claim_amount), 0) AS claim_amount
FROM known_claims
WHERE policy_id IS NOT NULL
GROUP BY policy_id
