-- uses: claim_rollup
SELECT basis, cap, count(loss) AS losses, count(*) FILTER (loss > cap) AS losses_above,
       coalesce(sum(loss - greatest(loss - cap, 0)), 0) AS retained_amount,
       sum(greatest(loss - cap, 0)) AS excess_amount,
       excess_amount / nullif(retained_amount + excess_amount, 0) AS excess_share
FROM (
    SELECT basis, unnest([10000, 25000, 50000, 100000, 200000, 500000]) AS cap
    FROM (VALUES ('claim'), ('policy')) bases(basis)
)
LEFT JOIN (
    SELECT 'claim' AS basis, if(claim_amount < 0, 0, claim_amount) AS loss FROM known_claims
    UNION ALL
    SELECT 'policy', greatest(claim_amount, 0) FROM claim_rollup
) USING (basis)
GROUP BY basis, cap
