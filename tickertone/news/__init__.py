"""Market news: crawling a site's archive, extracting and cleaning articles, and scoring them."""
