"""Sinks: the shared catalog table and the run's side tables."""
