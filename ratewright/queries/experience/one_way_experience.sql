-- uses: model_points
SELECT rating_variable, rating_level, count(*) AS policies, sum(exposure) AS exposure,
       sum(claim_nb) AS claim_count, sum(claim_amount) AS claim_amount,
       sum(claim_nb) / sum(exposure) AS observed_frequency,
       sum(claim_amount) / sum(exposure) AS observed_pure_premium,
       observed_pure_premium
           / (SELECT nullif(sum(claim_amount), 0) / sum(exposure) FROM model_points)
           AS observed_relativity
FROM model_points UNPIVOT INCLUDE NULLS (
    rating_level FOR rating_variable IN (
        driv_age_band, veh_age_band, bonus_malus_band, area, veh_gas, veh_power_band, density_band,
        veh_brand, region_code
    )
)
GROUP BY rating_variable, rating_level
