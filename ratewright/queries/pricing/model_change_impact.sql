-- uses: rated_policies
SELECT floor(round(20 * (proposed / selected_pure_premium - 1), 9))::BIGINT AS change_step,
       count(*) AS policies, sum(exposure) AS exposure,
       sum(weight * selected_pure_premium) / sum(weight) AS current_pure_premium,
       sum(weight * proposed) / sum(weight) AS proposed_pure_premium,
       sum(claim_amount) / sum(weight) AS observed_pure_premium
FROM rated_policies
NATURAL JOIN (
    SELECT area, veh_gas, COLUMNS('_band$'), log_density, selected_pure_premium AS proposed
    FROM risk_predictions
    WHERE model_version = 'proposed'
)
GROUP BY change_step
