"""Ingest, clean and publish a school's CRM, ledger, marketing and sales data with PySpark."""
