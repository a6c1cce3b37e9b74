"""Reusable DataFrame operators: reshaping, ranking, statistics and graphs."""
