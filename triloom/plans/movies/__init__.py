"""A property graph of people and movies."""
