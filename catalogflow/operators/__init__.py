"""Table-level operators over feed products and the catalog."""
