"""Preparing training text for language models: filtering, deduplication, scoring, mixing and sharding."""
