"""DataFrame operators: bars, volatility, episodes, ledger, quotes, fills, metrics, trajectories."""
