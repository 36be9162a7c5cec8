-- uses: known_claims
SELECT * FROM known_claims ANTI JOIN policies USING (policy_id)
