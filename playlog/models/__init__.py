"""Models trained on listening history. Data after a cutoff never leaks into training."""
