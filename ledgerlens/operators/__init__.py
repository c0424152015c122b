"""DataFrame operators: cleaning, reconciliation, quantiles, rules, reports, explanations."""
