"""Runnable jobs: each function takes a session and the folder that holds
the input tables, reads them with declared schemas and returns the result
DataFrame (writing stage tables where the job persists its output)."""
