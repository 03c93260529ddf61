"""Pattern matching, traversals and metrics on a property graph stored as two DataFrames."""
