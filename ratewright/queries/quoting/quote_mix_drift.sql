-- uses: model_points, quote_defaults
WITH records AS (
    SELECT COLUMNS('_band$|area|veh_gas'), true AS in_book FROM model_points
    UNION ALL BY NAME
    SELECT COLUMNS('_band$|area|veh_gas'), false AS in_book FROM quote_defaults
),
tariff(rating_variable, levels) AS (
    VALUES ('driv_age_band', ['18-24', '25-29', '30-39', '40-49', '50-59', '60-69', '70+']),
           ('veh_age_band', ['0-1', '2-5', '6-10', '11-15', '16-30', '31+']),
           ('bonus_malus_band', ['<50', '50-59', '60-79', '80-99', '100-119', '120-159', '160+']),
           ('area', ['A', 'B', 'C', 'D', 'E', 'F']),
           ('veh_gas', ['Regular', 'Diesel']),
           ('veh_power_band', ['1-5', '6-7', '8-9', '10-12', '13+']),
           ('density_band', ['0-100', '101-500', '501-1500', '1501-5000', '5001+'])
),
counts AS (
    SELECT rating_variable,
           [l FOR l IN levels IF lower(l) = lower(text) AND strlen(l) = strlen(text)][1]
               AS rating_level,
           count(*) FILTER (in_book) AS policies, count(*) FILTER (NOT in_book) AS quotes
    FROM records UNPIVOT INCLUDE NULLS (text FOR rating_variable IN (COLUMNS(* EXCLUDE (in_book))))
    JOIN tariff USING (rating_variable)
    GROUP BY ALL
),
shares AS (
    SELECT *,
           if(policies = 0, 0.5, policies) / nullif(sum(policies) OVER own, 0) AS policy_share,
           if(quotes = 0, 0.5, quotes) / nullif(sum(quotes) OVER own, 0) AS quote_share,
           (quote_share - policy_share) * ln(quote_share / policy_share) AS drift
    FROM counts
    WINDOW own AS (PARTITION BY rating_variable)
)
SELECT *, sum(drift) OVER (PARTITION BY rating_variable) AS variable_drift FROM shares
