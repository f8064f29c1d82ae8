"""Building blocks that take DataFrames and return DataFrames or fitted state."""
