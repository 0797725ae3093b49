"""Column expressions shared by operators: durations, numeric text, digests."""
