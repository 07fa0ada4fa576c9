"""Reading input tables and persisting outputs on any file system that Spark supports."""
