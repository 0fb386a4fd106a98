"""General ledger jobs: chart of accounts, posting reports and extract planning."""
