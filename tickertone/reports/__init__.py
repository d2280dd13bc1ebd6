"""Sentiment reports covering trends, authors, tickers, news comparisons and label quality."""
