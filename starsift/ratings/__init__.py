"""Movie ratings: the catalogue, incremental loads, exploratory analysis and prediction models."""
