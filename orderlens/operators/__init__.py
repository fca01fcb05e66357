"""DataFrame → DataFrame operators: cleaning, rollups, signals, scoring, ranking and more."""
