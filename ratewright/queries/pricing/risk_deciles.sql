-- uses: ranked_policies
SELECT risk_rank, decile, policy_id, exposure, claim_nb, claim_amount, selected_pure_premium
FROM ranked_policies
