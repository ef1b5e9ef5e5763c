"""Shared utilities: text normalization, skew-safe joins and ranking, quantiles and vector maths."""
