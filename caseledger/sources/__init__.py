"""Data sources and sinks: directories, topics, databases and persisted tables."""
