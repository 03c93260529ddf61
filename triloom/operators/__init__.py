"""Dataset-agnostic relational operators, implemented as DataFrame transformations."""
