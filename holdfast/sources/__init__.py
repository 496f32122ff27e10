"""Input readers and output writers. Paths can be on any Hadoop-compatible file system."""
