-- uses: model_points_sql
SELECT grouping(region_code, driv_age_band, area, veh_power_band)::INT AS rolled_up,
       region_code, driv_age_band, area, veh_power_band,
       count(*) AS policy_count,
       fsum(exposure) AS total_exposure,
       fsum(claim_nb) AS total_claims,
       fsum(claim_amount) AS total_claim_amount,
       total_claims / total_exposure AS observed_frequency,
       total_claim_amount / total_exposure AS observed_pure_premium,
       total_claim_amount / nullif(total_claims, 0) AS average_severity
FROM model_points_sql
GROUP BY CUBE (region_code, driv_age_band, area, veh_power_band)
HAVING policy_count > 0
