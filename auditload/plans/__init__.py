"""Composite jobs (register, load, finalize, whole runs) and query bindings."""
