"""DataFrame operators: per-line features, per-author statistics and profiles."""
