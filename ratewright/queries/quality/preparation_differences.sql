-- uses: twice_levelled_policies, claim_rollup, claim_rollup_sql
SELECT policy_id,
       least(greatest(claim_amount, 0), 200000) AS amount_model,
       coalesce(claim_amount_capped, 0) AS amount_sql,
       abs(amount_model - amount_sql) > 0.005 AS amount_differs,
       exposure < 1e-6 AS exposure_differs,
       abs(least(greatest(claim_nb, 0), 4) / least(greatest(exposure, 1e-6), 1)
           - coalesce(claim_nb, 0) / exposure) > 1e-6 AS frequency_differs,
       [area_level, veh_gas_level] IS DISTINCT FROM [area, veh_gas]
           OR [coalesce(b, 'Unknown') FOR b IN
                  [driv_age_band, veh_age_band, bonus_malus_band, veh_power_band, density_band]]
              <> [db_driv_age_band, db_veh_age_band, db_bonus_malus_band, db_veh_power_band,
                  db_density_band] AS levels_differ
FROM twice_levelled_policies
LEFT JOIN claim_rollup USING (policy_id)
LEFT JOIN claim_rollup_sql USING (policy_id)
WHERE exposure > 0 AND (amount_differs OR exposure_differs OR frequency_differs OR levels_differ)
