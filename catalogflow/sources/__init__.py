"""Sources: landed feed pages and image downloads, and their landing jobs."""
