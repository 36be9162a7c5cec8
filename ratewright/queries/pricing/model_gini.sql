-- uses: rated_policies
WITH steps AS (
    SELECT prediction, premium, sum(exposure) AS width, sum(claim_amount) AS rise,
           sum(sum(claim_amount)) OVER (PARTITION BY prediction ORDER BY premium) AS height
    FROM rated_policies
    UNPIVOT (premium FOR prediction IN (pred_freq_sev, pred_tweedie, selected_pure_premium))
    GROUP BY prediction, premium
)
SELECT prediction,
       1 - sum(width * (2 * height - rise)) / sum(width) / nullif(sum(rise), 0) AS gini,
       sum(rise) / sum(width * premium) AS actual_to_expected
FROM (VALUES ('pred_freq_sev'), ('pred_tweedie'), ('selected_pure_premium')) predictions(prediction)
LEFT JOIN steps USING (prediction)
GROUP BY prediction
