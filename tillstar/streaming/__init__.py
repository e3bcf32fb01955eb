"""Triggered streams: each run processes newly arrived data exactly once, then stops."""
