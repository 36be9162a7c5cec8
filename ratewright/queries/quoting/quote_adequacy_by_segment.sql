-- uses: quote_premiums
SELECT translate(COLUMNS('driv_age_band|area|veh_power_band'),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
       count(*) AS quote_count,
       sum(current_premium) AS current_total,
       sum(technical_premium) AS technical_total,
       sum(technical_premium) / sum(current_premium) - 1 AS indicated_change,
       count(*) FILTER (recommendation = 'Consider increase') AS increases,
       count(*) FILTER (recommendation = 'Consider decrease') AS decreases,
       count(*) FILTER (recommendation = 'Near adequate') AS adequate
FROM quote_premiums NATURAL JOIN quote_defaults
WHERE technical_premium > 0 AND current_premium > 0
GROUP BY ALL
