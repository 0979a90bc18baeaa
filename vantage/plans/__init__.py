"""The three analyses as DataFrame-in, DataFrame-out functions: epidemic, housing and films."""
