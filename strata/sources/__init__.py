"""Data sources and storage: feeds, tables and the warehouse."""
