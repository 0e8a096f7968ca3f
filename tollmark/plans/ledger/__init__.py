"""Reports on the ledger of settled charges, including tolls."""
