"""Two document collections: artists and artworks."""
