"""Data sources and storage: messages, feeds, raw tables and the warehouse."""
