-- uses: rated_policies
WITH losses AS (
    SELECT veh_brand, exposure, claim_amount AS actual,
           exposure * selected_pure_premium AS expected,
           sum(actual) OVER () / sum(expected) OVER () AS mean
    FROM rated_policies
),
makes AS (
    SELECT veh_brand, count(*) AS policies, sum(exposure) AS exposure, sum(actual) AS limited_loss,
           sum(expected) AS expected_loss, mean, sum((actual - mean * expected) ^ 2) AS noise
    FROM losses
    GROUP BY veh_brand, mean
),
variances AS (
    SELECT sum(noise) / sum(expected_loss) AS in_makes,
           (sum(expected_loss * (limited_loss / expected_loss - mean) ^ 2)
               - (count(*) - 1) * in_makes)
               / (sum(expected_loss) - sum(expected_loss ^ 2) / sum(expected_loss)) AS of_makes
    FROM makes
)
SELECT * EXCLUDE (mean, noise, signal),
       limited_loss / expected_loss / mean AS observed_relativity,
       1 - 1 / (1 + expected_loss * signal) AS credibility,
       1 + credibility * (observed_relativity - 1) AS credible_relativity
FROM (SELECT *, (SELECT greatest(of_makes, 0) / in_makes FROM variances) AS signal FROM makes)
