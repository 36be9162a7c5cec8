-- Each area's published loss beside the raw rows behind it. Claims are totalled by policy first,
-- which stands for pairing them with every model point of that policy. The candidates are the model
-- points whose id may occur among the raw claims.
WITH payments AS (
    SELECT policy_id, count(*) AS payments, sum(claim_amount) AS paid,
           sum(least(greatest(claim_amount, 0), {max_loss})) AS traced
    FROM {database}.raw_claims
    GROUP BY policy_id
),
entries (area, raw_rows, model_rows, segments, payments, paid, traced, published) AS (
    SELECT area, 1, 0, 0, 0, 0, 0, 0 FROM {database}.raw_policies
    UNION ALL
    SELECT area, 0, 1, 0, 0, 0, 0, 0 FROM {database}.model_points_sql
    UNION ALL
    SELECT area, 0, 0, 0, payments, paid, traced, 0
    FROM {{candidates}} AS points
    JOIN payments ON points.policy_id = greatest(payments.policy_id, payments.policy_id)
    UNION ALL
    SELECT area, 0, 0, 1, 0, 0, 0, 0 FROM {database}.experience_by_segment
    UNION ALL
    SELECT area, 0, 0, 0, 0, 0, 0, total_claim_amount FROM {database}.experience_by_area
)
SELECT area, sum(raw_rows) AS raw_policy_rows, sum(model_rows) AS model_rows,
       sum(segments) AS segments, sum(payments) AS claim_rows, sum(paid) AS paid_amount,
       sum(traced) AS traced_amount, sum(published) AS published_amount
FROM entries
GROUP BY area
