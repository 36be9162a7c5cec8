-- The members of the development sample, in no order.
-- uses: model_points
SELECT * EXCLUDE (place, book, claim_quota)
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY claim_nb > 0
               ORDER BY md5(concat('sample:42:', policy_id)), claim_nb, exposure, area, veh_power,
                        veh_age, driv_age, bonus_malus, veh_brand, veh_gas, density, region_code,
                        claim_nb_recorded
           ) AS place,
           count(*) OVER () AS book,
           least(count(*) FILTER (claim_nb > 0) OVER (), 15000) AS claim_quota
    FROM model_points
)
WHERE book <= 100000 OR place <= if(claim_nb > 0, claim_quota, 100000 - claim_quota)
