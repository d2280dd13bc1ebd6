"""Search, ranking, selection and mention-graph analysis for stored and scraped posts."""
