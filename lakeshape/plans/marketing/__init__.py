"""Email marketing activity, exported by the mailing tool as CSV files and ZIP archives."""
