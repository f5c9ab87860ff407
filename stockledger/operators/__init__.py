"""DataFrame operators of the ledger, the reports and the demand plan."""
