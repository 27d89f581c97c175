"""Whole jobs: each reads input tables and returns or writes its result."""
