"""Net win per player and game."""
