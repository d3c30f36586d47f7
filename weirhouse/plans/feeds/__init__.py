"""Decoding and batch reports for logs, topics, change logs and landed files."""
