"""Streaming jobs: continuous ingest and balances kept current as rows arrive."""
