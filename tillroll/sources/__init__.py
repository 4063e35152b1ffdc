"""Data sources and sinks: delivered files, CSV folders and stored tables."""
