"""Read and write tables and small JSON documents on any file system that Spark supports."""
