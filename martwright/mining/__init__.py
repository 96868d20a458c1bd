"""Infer relationships not present in the source feeds: market basket analysis and identity resolution."""
