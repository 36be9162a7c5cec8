-- uses: levelled_policies
SELECT policy_id, area_level AS area, veh_gas_level AS veh_gas, driv_age_band, veh_age_band,
       bonus_malus_band, veh_power_band, density_band, log_density
FROM levelled_policies
