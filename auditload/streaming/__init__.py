"""Structured Streaming versions of registration, reconciliation and alerting."""
