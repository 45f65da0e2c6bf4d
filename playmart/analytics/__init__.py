"""Reports on songs, artists, sessions and listeners."""
