-- The predictions of every stored model version for each distinct ratable risk.
-- uses: ratable_points
WITH risks AS (
    SELECT DISTINCT area, veh_gas, driv_age_band, veh_age_band, bonus_malus_band, veh_power_band,
                    log_density
    FROM ratable_points
),
terms AS (
    SELECT *,
           unnest(['intercept', 'log_density', 'area=' || area, 'veh_gas=' || veh_gas,
                   'driv_age_band=' || driv_age_band, 'veh_age_band=' || veh_age_band,
                   'bonus_malus_band=' || bonus_malus_band, 'veh_power_band=' || veh_power_band])
               AS term
    FROM risks
),
effects AS (
    SELECT *, coefficient * if(term = 'log_density', log_density, 1) AS effect
    FROM terms JOIN stored_models USING (term)
    WHERE NOT isnan(coefficient)
)
SELECT *,
       pred_frequency * pred_severity AS pred_freq_sev,
       0.7 * pred_freq_sev + 0.3 * pred_tweedie AS selected_pure_premium
FROM (
    SELECT * EXCLUDE (term, model_name, coefficient, effect),
           exp(sum(if(model_name = 'frequency', effect, 0) ORDER BY term)) AS pred_frequency,
           exp(sum(if(model_name = 'severity', effect, 0) ORDER BY term)) AS pred_severity,
           exp(sum(if(model_name = 'pure_premium', effect, 0) ORDER BY term)) AS pred_tweedie
    FROM effects
    GROUP BY ALL
)
