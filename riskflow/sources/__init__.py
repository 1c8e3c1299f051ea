"""Data I/O: table schemas, files, raw feeds, databases and incrementally merged tables."""
