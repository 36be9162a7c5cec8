-- uses: rated_policies
SELECT usable.scenario, driv_age_band, area, veh_power_band, exposure,
       expected * usable.multiplier AS premium_total,
       premium_total / exposure AS technical_premium,
       usable.multiplier
           / (SELECT nullif(multiplier, 0) FROM scenario_multipliers WHERE scenario = 'base')
           AS ratio_to_base,
       loss / nullif(premium_total, 0) AS loss_ratio
FROM (
    SELECT driv_age_band, area, veh_power_band, sum(exposure) AS exposure,
           sum(exposure * selected_pure_premium) AS expected, sum(claim_amount) AS loss,
           unnest((SELECT list(s) FROM scenario_multipliers s WHERE multiplier IS NOT NULL))
               AS usable
    FROM rated_policies
    GROUP BY driv_age_band, area, veh_power_band
)
