"""Profiling, fold and ensemble jobs for a wide table of anonymous features with a binary target."""
