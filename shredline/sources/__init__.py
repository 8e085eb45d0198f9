"""Storage and I/O: versioned table snapshots, gate checkpoints, message and
JSON-array files, change logs."""
