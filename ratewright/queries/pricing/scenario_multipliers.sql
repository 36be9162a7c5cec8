SELECT *,
       (1 + loss_trend) * (1 + expense_load) / if(target_loss_ratio > 0, target_loss_ratio, NULL)
           * (1 + profit_load) AS multiplier
FROM (
    SELECT scenario, coalesce(description, '') AS description,
           if(isnan(COLUMNS('loss|load')), NULL, COLUMNS('loss|load'))
    FROM scenarios
)
