-- The levels by the database rules as well, stated by where they depart from the modelling rules.
-- uses: levelled_policies
SELECT *,
       if(driv_age >= 18, coalesce(driv_age_band, '70+'), 'Unknown') AS db_driv_age_band,
       if(veh_age >= 0, coalesce(veh_age_band, '31+'), 'Unknown') AS db_veh_age_band,
       if(bonus_malus IS NULL, 'Unknown',
          coalesce(bonus_malus_band, if(bonus_malus < 0, '<50', '160+'))) AS db_bonus_malus_band,
       if(veh_power >= 1, coalesce(veh_power_band, '13+'), 'Unknown') AS db_veh_power_band,
       if(density >= 0 AND (density = floor(density) OR floor(density) NOT IN (100, 500, 1500)),
          coalesce(density_band, '5001+'), 'Unknown') AS db_density_band,
       log10(1 + if(density >= 0, density, NULL)) AS db_log_density
FROM levelled_policies
