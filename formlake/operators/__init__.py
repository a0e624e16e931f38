"""DataFrame transformations. They take and return DataFrames and never modify stored tables."""
