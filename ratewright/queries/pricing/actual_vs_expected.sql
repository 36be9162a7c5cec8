-- uses: rated_policies
SELECT region_code, veh_brand, count(*) AS policies, sum(exposure) AS exposure,
       sum(claim_nb) AS actual_claims, sum(weight * pred_frequency) AS expected_claims,
       sum(claim_amount) AS actual_loss, sum(weight * selected_pure_premium) AS expected_loss,
       actual_claims / expected_claims AS claim_ratio, actual_loss / expected_loss AS cost_ratio
FROM rated_policies
GROUP BY region_code, veh_brand
