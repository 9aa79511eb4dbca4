"""Reports and analyses over the four mart tables."""
