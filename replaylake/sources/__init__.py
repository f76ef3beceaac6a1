"""Data I/O: table schemas, published snapshots and the request journal."""
