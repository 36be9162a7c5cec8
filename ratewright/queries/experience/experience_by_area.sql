-- uses: experience_cube
SELECT * EXCLUDE (rolled_up, region_code, driv_age_band, veh_power_band),
       row_number() OVER (ORDER BY round(observed_pure_premium, 6) DESC, area)::INT AS sort_position
FROM experience_cube
WHERE rolled_up = 13
