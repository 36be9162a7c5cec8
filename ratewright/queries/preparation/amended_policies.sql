-- The policy records after all amendments.
-- uses: known_policies
SELECT *, NULL::BIGINT AS amendment_id
FROM known_policies ANTI JOIN policy_amendments USING (policy_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, cancelled) REPLACE (
    if(isnan(claim_nb), NULL, claim_nb) AS claim_nb,
    if(isnan(exposure), NULL, exposure) AS exposure,
    if(isnan(density), NULL, density) AS density
)
FROM policy_amendments
WHERE policy_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, amendment_id DESC) = 1
    AND NOT cancelled
