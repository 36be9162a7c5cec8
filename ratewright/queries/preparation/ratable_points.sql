-- uses: model_points
SELECT * FROM model_points
WHERE area || veh_gas || driv_age_band || veh_age_band || bonus_malus_band || veh_power_band
          IS NOT NULL
  AND log_density IS NOT NULL
