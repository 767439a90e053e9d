"""Readers and writers: Parquet tables, landed JSON documents, ledger text, CSV reports, JDBC."""
