-- uses: twice_levelled_policies, claim_rollup_sql
SELECT policy_id, least(e, 1) AS exposure, least(greatest(n, 0), 4) AS claim_nb,
       area, veh_power, veh_age, driv_age, bonus_malus, veh_brand, veh_gas, density, region_code,
       payments AS claim_rows, greatest(claim_amount_raw, 0) AS claim_amount_raw,
       loss AS claim_amount,
       if(trunc(n) <> payments, 1, 0) AS count_mismatch,
       if(loss = 0 AND n > 0, 1, 0) AS zero_amount_claim,
       COLUMNS('^db_(.*)') AS '\1',
       coalesce(n / e, 0) AS frequency, loss / e AS pure_premium,
       if(n > 0, loss / n, NULL) AS avg_claim_amount
FROM (
    SELECT * EXCLUDE (claim_nb, exposure), claim_nb AS n, exposure AS e,
           greatest(claim_amount_capped, 0) AS loss, greatest(claim_rows, 0) AS payments
    FROM twice_levelled_policies LEFT JOIN claim_rollup_sql USING (policy_id)
)
WHERE e > 0
