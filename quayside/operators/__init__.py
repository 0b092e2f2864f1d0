"""DataFrame operators: cleaning, deduplication, star building, lookups, questions, reports, writers."""
