"""I/O for downloads, landed files, lookup data and stored tables."""
