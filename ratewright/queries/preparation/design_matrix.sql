-- uses: ratable_points
SELECT policy_id, COLUMNS(* EXCLUDE (policy_id))::DOUBLE
FROM (
    SELECT policy_id, 1 AS intercept,
           area = 'B' AS area_b, area = 'C' AS area_c, area = 'D' AS area_d,
           area = 'E' AS area_e, area = 'F' AS area_f,
           veh_power_band = '6-7' AS veh_power_6_7, veh_power_band = '8-9' AS veh_power_8_9,
           veh_power_band = '10-12' AS veh_power_10_12, veh_power_band = '13+' AS veh_power_13_plus,
           veh_gas = 'Diesel' AS veh_gas_diesel,
           driv_age_band = '25-29' AS driv_age_25_29, driv_age_band = '30-39' AS driv_age_30_39,
           driv_age_band = '40-49' AS driv_age_40_49, driv_age_band = '50-59' AS driv_age_50_59,
           driv_age_band = '60-69' AS driv_age_60_69, driv_age_band = '70+' AS driv_age_70_plus,
           veh_age_band = '2-5' AS veh_age_2_5, veh_age_band = '6-10' AS veh_age_6_10,
           veh_age_band = '11-15' AS veh_age_11_15, veh_age_band = '16-30' AS veh_age_16_30,
           veh_age_band = '31+' AS veh_age_31_plus,
           bonus_malus_band = '50-59' AS bonus_malus_50_59,
           bonus_malus_band = '60-79' AS bonus_malus_60_79,
           bonus_malus_band = '80-99' AS bonus_malus_80_99,
           bonus_malus_band = '100-119' AS bonus_malus_100_119,
           bonus_malus_band = '120-159' AS bonus_malus_120_159,
           bonus_malus_band = '160+' AS bonus_malus_160_plus,
           log_density
    FROM ratable_points
)
