"""Processing of ingested post search API responses: pages, posts, authors and cursors."""
