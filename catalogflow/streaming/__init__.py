"""Structured Streaming: the catalog sync driven by landed feed pages."""
