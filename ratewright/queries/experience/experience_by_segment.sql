-- uses: experience_cube
SELECT * EXCLUDE (rolled_up, region_code),
       row_number() OVER (
           ORDER BY round(total_exposure, 6) DESC, driv_age_band, area, veh_power_band
       )::INT AS sort_position
FROM experience_cube
WHERE rolled_up = 8
