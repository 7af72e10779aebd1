"""Runnable jobs over a folder of tables, and SQL parameter rendering."""
