-- The policy records with NaN as null.
SELECT * REPLACE (
    if(isnan(claim_nb), NULL, claim_nb) AS claim_nb,
    if(isnan(exposure), NULL, exposure) AS exposure,
    if(isnan(density), NULL, density) AS density
)
FROM policies
