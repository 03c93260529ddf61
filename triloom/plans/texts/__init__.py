"""Word analysis over a text corpus and handling of text-encoded values."""
