"""Domain-agnostic DataFrame operators for keys, merges, history, ranking and rules."""
