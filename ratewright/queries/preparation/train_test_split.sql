-- uses: model_points
SELECT policy_id, claim_nb, exposure,
       ('0x' || md5(concat('split:42:', policy_id))[:8])::BIGINT / 4294967296 < 0.75 AS is_train
FROM model_points
