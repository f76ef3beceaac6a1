"""Jobs that move videos between the live catalogue and the archive, and run cascading deletes."""
