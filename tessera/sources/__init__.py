"""Readers for landed tables and files."""
