"""DataFrame → DataFrame operators, grouped by the flow they serve."""
