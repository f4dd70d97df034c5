"""Readers and writers: stored tables, uploaded schedule files, versioned stores."""
