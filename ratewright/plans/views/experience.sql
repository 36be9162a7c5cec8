-- Observed experience by some keys, numbered from the highest value of one measure. Rows are
-- numbered within narrow ranges of that order, and only the sizes of the ranges meet in one task.
WITH report AS (
    SELECT {keys},
           count(*) AS policy_count,
           sum(exposure) AS total_exposure,
           sum(claim_nb) AS total_claims,
           sum(claim_amount) AS total_claim_amount,
           try_divide(total_claims, total_exposure) AS observed_frequency,
           try_divide(total_claim_amount, total_exposure) AS observed_pure_premium,
           try_divide(total_claim_amount, total_claims) AS average_severity
    FROM {database}.model_points_sql
    GROUP BY {keys}
),
ranged AS (
    SELECT *, round({measure}, 6) AS measure, floor(100 * log1p(measure)) AS magnitude,
           IF(measure = 0, left({first_key}, 2), '') AS initials
    FROM report
),
ranges AS (
    SELECT magnitude AS range_magnitude, initials AS range_initials,
           sum(count(*)) OVER (ORDER BY magnitude DESC, initials NULLS LAST) - count(*) AS earlier
    FROM ranged
    GROUP BY magnitude, initials
)
SELECT * EXCEPT (measure, magnitude, initials, range_magnitude, range_initials, earlier),
       int(earlier + row_number() OVER (
           PARTITION BY magnitude, initials ORDER BY measure DESC, {ties}
       )) AS sort_position
FROM ranged
JOIN ranges ON magnitude <=> range_magnitude AND initials <=> range_initials
