"""Models trained on votes and titles, each with a query that applies it to a dataset."""
