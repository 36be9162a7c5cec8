-- The four checks on the raw inputs that both reports share.
-- uses: orphan_claims
FROM (VALUES
    ('frequency_rows_raw', (SELECT count(*) FROM policies), 'info'),
    ('severity_rows_raw', (SELECT count(*) FROM claims), 'info'),
    ('duplicate_policy_ids_in_freq',
     (SELECT count(*) - count(DISTINCT policy_id) FROM policies), 'warn'),
    ('claims_without_policy_record', (SELECT count(*) FROM orphan_claims), 'warn')
) checks(check_name, check_value, status)
