"""Streaming jobs: the same results maintained while the feeds arrive, restartable from saved progress."""
