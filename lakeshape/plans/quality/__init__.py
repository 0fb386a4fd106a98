"""Data quality audits of the source data, to run before relying on downstream datasets."""
