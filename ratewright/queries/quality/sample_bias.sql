-- uses: sampled_points
SELECT area,
       count(*) FILTER (whole) AS book_policies,
       count(*) FILTER (NOT whole) AS sample_policies,
       sum(claim_nb) FILTER (whole) / sum(exposure) FILTER (whole) AS book_frequency,
       sum(claim_nb) FILTER (NOT whole) / sum(exposure) FILTER (NOT whole) AS sample_frequency,
       sum(claim_amount) FILTER (whole) / sum(exposure) FILTER (whole) AS book_pure_premium,
       sum(claim_amount) FILTER (NOT whole) / sum(exposure) FILTER (NOT whole)
           AS sample_pure_premium
FROM (SELECT *, true AS whole FROM model_points UNION ALL SELECT *, false FROM sampled_points)
GROUP BY area
