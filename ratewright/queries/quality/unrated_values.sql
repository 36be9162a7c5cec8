-- uses: levelled_policies
SELECT column_name, raw_value, count(*) AS policies,
       sum(least(greatest(exposure, 1e-6), 1)) AS exposure
FROM (
    SELECT exposure,
           unnest(['area', 'veh_gas', 'driv_age', 'veh_age', 'bonus_malus', 'veh_power', 'density'])
               AS column_name,
           unnest([area, veh_gas, driv_age::TEXT, veh_age::TEXT, bonus_malus::TEXT, veh_power::TEXT,
                   NULL]) AS raw_value,
           unnest([area_level, veh_gas_level, driv_age_band, veh_age_band, bonus_malus_band,
                   veh_power_band, density::TEXT]) AS rated_as
    FROM levelled_policies
    WHERE exposure > 0
)
WHERE rated_as IS NULL
GROUP BY column_name, raw_value
