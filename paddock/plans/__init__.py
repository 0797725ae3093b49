"""Multi-step plans: training sets and splits, model training and scoring, backtests."""
