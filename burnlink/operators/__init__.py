"""DataFrame-to-DataFrame operators: rollups, scoring, ledger, worklist, diagnostics."""
