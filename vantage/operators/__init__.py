"""DataFrame operators: cleaning, aggregation, windows, profiling, statistics and encoding."""
