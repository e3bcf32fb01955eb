"""Models trained on the silver orders table."""
