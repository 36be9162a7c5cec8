-- uses: input_checks, model_points_sql
FROM input_checks
UNION ALL
SELECT unnest(['model_rows_after_sql_cleaning', 'nonpositive_or_missing_exposure_raw',
               'claimnb_mismatch_policy_rows', 'zero_claim_amount_positive_claim_count']),
       unnest([count(*), (SELECT count(*) FROM policies) - count(*),
               count(*) FILTER (count_mismatch = 1), count(*) FILTER (zero_amount_claim = 1)]),
       unnest(['info', 'fail', 'warn', 'warn'])
FROM model_points_sql
UNION ALL
SELECT unnest(['claim_amounts_above_200k_raw', 'negative_claim_amounts_raw']),
       unnest([count(*) FILTER (claim_amount > 200000), count(*) FILTER (claim_amount < 0)]),
       'warn'
FROM known_claims
