"""Co-viewing analysis: relationships between videos based on shared viewers."""
