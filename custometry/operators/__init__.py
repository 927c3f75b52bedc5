"""Source-agnostic analytical transformations that take and return DataFrames."""
