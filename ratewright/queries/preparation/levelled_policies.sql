-- Each raw record beside its levels by the modelling rules. A band's label is picked by the
-- number of inner edges below the value.
-- uses: known_policies
SELECT *,
       if(area IN ('A', 'B', 'C', 'D', 'E', 'F'), area, NULL) AS area_level,
       if(veh_gas IN ('Regular', 'Diesel'), veh_gas, NULL) AS veh_gas_level,
       if(driv_age BETWEEN 17 AND 120,
          ['18-24', '25-29', '30-39', '40-49', '50-59', '60-69', '70+']
              [1 + len([e FOR e IN [24, 29, 39, 49, 59, 69] IF e < driv_age])],
          NULL) AS driv_age_band,
       if(veh_age BETWEEN -1 AND 120,
          ['0-1', '2-5', '6-10', '11-15', '16-30', '31+']
              [1 + len([e FOR e IN [1, 5, 10, 15, 30] IF e < veh_age])],
          NULL) AS veh_age_band,
       if(bonus_malus BETWEEN 0 AND 400,
          ['<50', '50-59', '60-79', '80-99', '100-119', '120-159', '160+']
              [1 + len([e FOR e IN [49, 59, 79, 99, 119, 159] IF e < bonus_malus])],
          NULL) AS bonus_malus_band,
       if(veh_power BETWEEN 0 AND 99,
          ['1-5', '6-7', '8-9', '10-12', '13+']
              [1 + len([e FOR e IN [5, 7, 9, 12] IF e < veh_power])],
          NULL) AS veh_power_band,
       if(density BETWEEN 0 AND 100000,
          ['0-100', '101-500', '501-1500', '1501-5000', '5001+']
              [1 + len([e FOR e IN [100, 500, 1500, 5000] IF e < density])],
          NULL) AS density_band,
       ln(1 + if(density < 0, 0, density)) AS log_density
FROM known_policies
