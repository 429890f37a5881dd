"""Single-pass, bounded-memory approximations for when exact aggregations are too expensive."""
