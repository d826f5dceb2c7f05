"""Models for prioritizing work. Scores are advisory and never trigger automatic approval."""
