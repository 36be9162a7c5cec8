"""Statistical models of claim cost, fitted in distributed passes over the policy portfolio."""
