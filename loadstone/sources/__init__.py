"""Readers and writers: text files, configuration, versioned tables and collections."""
