-- uses: ratable_points
SELECT policy_id, region_code, 'missing_id' AS reason FROM policies WHERE policy_id IS NULL
UNION ALL
SELECT policy_id, region_code, 'repeated_id' FROM policies
QUALIFY count(policy_id) OVER (PARTITION BY policy_id) > 1
UNION ALL
SELECT policy_id, region_code, 'no_exposure' FROM known_policies WHERE coalesce(exposure, 0) <= 0
UNION ALL
SELECT policy_id, region_code, 'count_mismatch' FROM model_points WHERE count_mismatch
UNION ALL
SELECT policy_id, region_code, 'zero_amount_claim' FROM model_points WHERE zero_amount_claim
UNION ALL
SELECT policy_id, region_code, 'loss_at_cap' FROM model_points WHERE claim_amount >= 200000
UNION ALL
SELECT policy_id, region_code, 'not_ratable' FROM (FROM model_points EXCEPT ALL FROM ratable_points)
