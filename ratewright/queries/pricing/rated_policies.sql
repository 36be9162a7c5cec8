-- uses: weighted_policies
SELECT * FROM weighted_policies WHERE weight IS NOT NULL
