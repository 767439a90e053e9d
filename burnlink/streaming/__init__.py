"""The rollup, scoring and ledger jobs on growing tables, with Structured Streaming."""
