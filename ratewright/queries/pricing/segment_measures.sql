-- The measures of each segment, both split by region and whole.
-- uses: weighted_policies
SELECT grouping(region_code) = 0 AS by_region, region_code, driv_age_band, area, veh_power_band,
       count(*) AS policies, fsum(exposure) AS exposure, sum(claim_nb) AS claim_count,
       sum(claim_nb) / sum(exposure) AS observed_frequency,
       sum(claim_amount) / sum(exposure) AS observed_pure_premium,
       sum(weight * pred_frequency) / sum(weight) AS predicted_frequency,
       sum(weight * pred_severity) / sum(weight) AS predicted_severity,
       sum(weight * selected_pure_premium) / sum(weight) AS selected_pure_premium,
       sum(weight * technical_premium) / sum(weight) AS technical_premium,
       row_number() OVER (
           PARTITION BY grouping(region_code)
           ORDER BY round(fsum(exposure), 6) DESC, region_code, driv_age_band, area, veh_power_band
       )::INT AS sort_position
FROM weighted_policies
GROUP BY driv_age_band, area, veh_power_band, ROLLUP (region_code)
