"""Generic DataFrame operators: stored tables, merges, dedup, ranking, history,
sketches and graph algorithms."""
