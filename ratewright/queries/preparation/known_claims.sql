-- The claims with NaN as null.
SELECT policy_id, if(isnan(claim_amount), NULL, claim_amount) AS claim_amount FROM claims
