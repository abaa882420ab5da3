"""Column-level helpers for timestamps, labels, exact sums and strict JSON parsing."""
