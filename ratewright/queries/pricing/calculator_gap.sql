-- uses: rated_policies, rating_factors
WITH cells AS (
    SELECT DISTINCT area, veh_gas, COLUMNS('_band$') FROM rated_policies WHERE density_band NOTNULL
),
tariff AS (
    SELECT unnest(cell),
           product(relativity) * (SELECT portfolio_selected_pure_premium FROM portfolio_summary)
               AS calculated
    FROM (SELECT cells AS cell, * FROM cells)
    UNPIVOT (rating_level FOR rating_variable IN (COLUMNS(* EXCLUDE (cell))))
    JOIN rating_factors USING (rating_variable, rating_level)
    GROUP BY cell
)
SELECT driv_age_band, bonus_malus_band, count(*) AS policies, sum(exposure) AS exposure,
       sum(weight * selected_pure_premium) / sum(weight) AS model_pure_premium,
       sum(weight * calculated) / sum(weight) AS calculator_pure_premium,
       calculator_pure_premium / model_pure_premium AS gap_ratio,
       count(*) FILTER (calculated > 1.05 * selected_pure_premium) AS overpriced_policies,
       count(*) FILTER (calculated < 0.95 * selected_pure_premium) AS underpriced_policies
FROM rated_policies NATURAL JOIN tariff
GROUP BY driv_age_band, bonus_malus_band
