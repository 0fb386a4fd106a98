"""Music store jobs: sales reporting tables, catalog listings and playlist dumps."""
