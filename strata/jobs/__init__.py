"""Restartable jobs that read and write warehouse tables."""
