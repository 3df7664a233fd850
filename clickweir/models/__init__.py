"""Models trained on archived events."""
