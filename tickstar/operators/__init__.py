"""DataFrame transformations for the tick pipeline, and skew-safe primitives shared by the analytics."""
