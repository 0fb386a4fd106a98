"""Data cleaning, career aggregation and entity resolution for contacts and applicants."""
