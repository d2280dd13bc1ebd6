"""Column expressions for text, timestamps, engagement, class scores and HTML."""
