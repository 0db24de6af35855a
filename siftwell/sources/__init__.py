"""Data sources and sinks: directory trees, the topic, the archive and tables."""
