-- uses: orphan_claims, model_points
SELECT (SELECT coalesce(sum(claim_amount), 0) FROM known_claims) AS raw_total,
       (SELECT coalesce(sum(claim_amount), 0) FROM orphan_claims) AS orphan_amount,
       (SELECT coalesce(sum(claim_amount), 0)
        FROM known_claims
        SEMI JOIN policies USING (policy_id)
        ANTI JOIN model_points USING (policy_id)) AS unexposed_amount,
       coalesce(sum((k - 1) * t), 0) AS repeated_amount,
       coalesce(sum(k * greatest(-t, 0)), 0) AS floored_amount,
       coalesce(sum(k * greatest(t - 200000, 0)), 0) AS capped_amount,
       (SELECT coalesce(sum(claim_amount), 0) FROM model_points) AS modelled_total
FROM (SELECT policy_id, count(*) AS k FROM model_points GROUP BY policy_id)
JOIN (SELECT policy_id, claim_amount AS t FROM claim_rollup) USING (policy_id)
