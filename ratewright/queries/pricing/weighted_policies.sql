-- Scored policies with the weight that they have in a mean of predictions.
-- uses: scored_policies
SELECT *, if(selected_pure_premium IS NULL, NULL, exposure) AS weight FROM scored_policies
