"""Preparing text for language-model training: filtering, deduplicating, decontaminating, mixing, formatting and sharding."""
