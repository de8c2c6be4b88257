"""Report operators: lazy functions from canonical rows to report DataFrames."""
