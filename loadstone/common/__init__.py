"""General-purpose Spark utilities used throughout the library. They contain no search-specific logic."""
