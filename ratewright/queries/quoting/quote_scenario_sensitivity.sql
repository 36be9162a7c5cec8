-- uses: quote_premiums, scenario_multipliers
WITH repriced AS (
    SELECT quote_id, usable.scenario, selected_pure_premium * usable.multiplier AS premium,
           CASE WHEN current_premium <= 0 THEN 'No current premium supplied'
                WHEN abs(round(premium / current_premium - 1, 12)) <= 0.05 THEN 'Near adequate'
                WHEN premium > current_premium THEN 'Consider increase'
                ELSE 'Consider decrease' END AS advice
    FROM (
        SELECT *,
               unnest((SELECT list(s) FROM scenario_multipliers s WHERE multiplier IS NOT NULL))
                   AS usable
        FROM quote_premiums
        WHERE unmatched_levels = 0
    )
)
SELECT own.scenario, own.advice AS recommendation, count(*) AS quote_count,
       sum(own.premium) AS technical_total,
       count(*) FILTER (own.advice <> base.advice) AS changed_from_base
FROM repriced own JOIN repriced base ON own.quote_id = base.quote_id AND base.scenario = 'base'
GROUP BY ALL
