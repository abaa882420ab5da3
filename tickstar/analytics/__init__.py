"""Metrics, audits and models, implemented as DataFrame transformations that do not read or write tables."""
