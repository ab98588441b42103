"""Feature computations that transform a portfolio into a DataFrame without writing tables."""
