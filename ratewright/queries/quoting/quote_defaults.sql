SELECT quote_id,
       coalesce(q.driv_age_band, '30-39') AS driv_age_band,
       coalesce(q.veh_age_band, '2-5') AS veh_age_band,
       coalesce(q.bonus_malus_band, '50-59') AS bonus_malus_band,
       coalesce(q.area, 'D') AS area,
       coalesce(q.veh_gas, 'Regular') AS veh_gas,
       coalesce(q.veh_power_band, '6-7') AS veh_power_band,
       coalesce(q.density_band, '501-1500') AS density_band,
       coalesce(q.loss_trend, 0.04) AS loss_trend,
       coalesce(q.expense_load, 0.30) AS expense_load,
       coalesce(q.target_loss_ratio, 0.65) AS target_loss_ratio,
       coalesce(q.profit_load, 0.03) AS profit_load,
       coalesce(q.current_premium, 0) AS current_premium,
       (13 - list_count([UNPACK(COLUMNS(*)::TEXT)]))::INT AS defaults_used
FROM (
    SELECT DISTINCT quote_id, COLUMNS('_band$|area|veh_gas'),
                    if(isnan(COLUMNS('loss|load|premium')), NULL, COLUMNS('loss|load|premium'))
    FROM quote_requests
) q
