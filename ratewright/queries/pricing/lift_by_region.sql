-- uses: ranked_policies
SELECT region_code, local_decile AS decile, count(*) AS policies, sum(exposure) AS exposure,
       sum(claim_amount) / sum(exposure) AS observed_pure_premium,
       sum(weight * selected_pure_premium) / sum(weight) AS selected_pure_premium
FROM ranked_policies
GROUP BY region_code, local_decile
