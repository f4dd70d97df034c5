"""Query plans over a directory of stored tables, and end-to-end jobs."""
