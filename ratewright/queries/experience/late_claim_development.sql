-- uses: model_points
SELECT area, sum(exposure) AS exposure, sum(claim_amount) AS extract_loss,
       sum(least(greatest(developed, 0), 200000)) AS developed_loss,
       developed_loss / sum(exposure) AS developed_pure_premium,
       developed_loss / nullif(extract_loss, 0) AS development_factor
FROM model_points
LEFT JOIN (
    SELECT policy_id, sum(claim_amount) AS developed
    FROM (FROM claims UNION ALL BY NAME SELECT DISTINCT * FROM late_claims)
    WHERE NOT isnan(claim_amount)
    GROUP BY policy_id
) USING (policy_id)
GROUP BY area
