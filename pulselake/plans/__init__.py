"""Runnable jobs over a folder of tables, and the per-role batch runner."""
