"""Summary statistics for the shop directory and the overall market."""
