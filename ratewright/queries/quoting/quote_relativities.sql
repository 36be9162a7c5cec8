-- uses: quote_defaults
WITH matches AS (
    SELECT quote_id, variable, relativity
    FROM (
        FROM quote_defaults UNPIVOT (level FOR variable IN (COLUMNS('_band$|area|veh_gas')))
    )
    LEFT JOIN (FROM tariff_factors WHERE NOT isnan(relativity))
      ON variable = rating_variable
     AND translate(level, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(rating_level, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT quote_id,
       sum(if(variable = 'driv_age_band', relativity, 0)) AS driv_age_factor,
       sum(if(variable = 'veh_age_band', relativity, 0)) AS veh_age_factor,
       sum(if(variable = 'bonus_malus_band', relativity, 0)) AS bonus_malus_factor,
       sum(if(variable = 'area', relativity, 0)) AS area_factor,
       sum(if(variable = 'veh_gas', relativity, 0)) AS veh_gas_factor,
       sum(if(variable = 'veh_power_band', relativity, 0)) AS veh_power_factor,
       sum(if(variable = 'density_band', relativity, 0)) AS density_factor,
       (7 - count(DISTINCT variable) FILTER (relativity IS NOT NULL))::INT AS unmatched_levels,
       driv_age_factor * veh_age_factor * bonus_malus_factor * area_factor * veh_gas_factor
           * veh_power_factor * density_factor AS combined_relativity
FROM matches
GROUP BY quote_id
