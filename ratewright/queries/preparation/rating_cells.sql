-- uses: model_points
SELECT area, veh_gas, driv_age_band, veh_age_band, bonus_malus_band, veh_power_band, density_band,
       count(*) AS policies, count(*) FILTER (claim_nb > 0) AS claiming_policies,
       sum(exposure) AS exposure, sum(claim_nb) AS claim_count, sum(claim_amount) AS claim_amount
FROM model_points
GROUP BY ALL
