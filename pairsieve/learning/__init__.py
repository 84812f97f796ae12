"""Models for pair scoring and blocking key selection."""
