"""Reusable DataFrame operators: profiling, checks, shares, outliers, tests."""
