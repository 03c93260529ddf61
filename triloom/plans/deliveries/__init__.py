"""Schema discovery and profiling for landed files with no declared schema."""
