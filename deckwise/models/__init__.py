"""Machine learning models trained on game data."""
