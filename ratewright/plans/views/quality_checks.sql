-- The ten quality checks, from one scan of each raw table and one of the model points. Policy ids
-- are totalled in blocks of 64 neighbouring numbers, with one bit for each id that occurs.
WITH policy_blocks AS (
    SELECT shiftright(policy_id, 6) AS id_block,
           coalesce(bit_or(shiftleft(1L, int(policy_id & 63))), 0) AS id_bits,
           count(*) AS policies,
           count_if(exposure > 0) AS exposed
    FROM {database}.raw_policies
    GROUP BY shiftright(policy_id, 6)
),
claimed_ids AS (
    SELECT shiftright(policy_id, 6) AS id_block,
           int(policy_id & 63) AS place,
           count(*) AS claims,
           count_if(claim_amount > {max_loss}) AS large,
           count_if(claim_amount < 0) AS negative
    FROM {database}.raw_claims
    GROUP BY policy_id
),
claim_blocks AS (
    SELECT id_block, collect_list(struct(place, claims)) AS entries,
           sum(claims) AS claims, sum(large) AS large, sum(negative) AS negative
    FROM claimed_ids
    GROUP BY id_block
),
ledger AS (
    SELECT *, aggregate(entries, 0L, (so_far, entry) ->
               so_far + IF(getbit(id_bits, entry.place) = 1, 0, entry.claims)
           ) AS orphans
    FROM policy_blocks
    FULL JOIN claim_blocks USING (id_block)
)
SELECT check_name, coalesce(check_value, 0) AS check_value, status
FROM (
    SELECT stack(7,
        'frequency_rows_raw', sum(policies), 'info',
        'severity_rows_raw', sum(claims), 'info',
        'duplicate_policy_ids_in_freq', sum(policies) - sum(bit_count(id_bits)), 'warn',
        'claims_without_policy_record', sum(orphans), 'warn',
        'nonpositive_or_missing_exposure_raw', sum(policies - exposed), 'fail',
        'claim_amounts_above_200k_raw', sum(large), 'warn',
        'negative_claim_amounts_raw', sum(negative), 'warn'
    ) AS (check_name, check_value, status)
    FROM ledger
    UNION ALL
    SELECT stack(3,
        'model_rows_after_sql_cleaning', count(*), 'info',
        'claimnb_mismatch_policy_rows', sum(count_mismatch), 'warn',
        'zero_claim_amount_positive_claim_count', sum(zero_amount_claim), 'warn'
    )
    FROM {database}.model_points_sql
)
