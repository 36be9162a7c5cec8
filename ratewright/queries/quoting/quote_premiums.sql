-- uses: quote_relativities
SELECT quote_id, unmatched_levels, combined_relativity,
       350 * combined_relativity AS selected_pure_premium,
       selected_pure_premium * (1 + loss_trend) AS trended_pure_premium,
       trended_pure_premium * (1 + expense_load)
           / if(target_loss_ratio > 0, target_loss_ratio, NULL) * (1 + profit_load)
           AS technical_premium,
       current_premium,
       technical_premium / if(current_premium > 0, current_premium, NULL) - 1 AS rate_change,
       CASE WHEN current_premium <= 0 THEN 'No current premium supplied'
            WHEN abs(round(rate_change, 12)) <= 0.05 THEN 'Near adequate'
            WHEN rate_change > 0 THEN 'Consider increase'
            WHEN rate_change < 0 THEN 'Consider decrease' END AS recommendation
FROM quote_defaults JOIN quote_relativities USING (quote_id)
