"""Restartable jobs that maintain persisted data. Storage paths are passed as parameters."""
