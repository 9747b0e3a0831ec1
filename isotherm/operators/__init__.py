"""DataFrame -> DataFrame jobs. Each takes already-read tables so it runs on any source."""
