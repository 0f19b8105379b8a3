"""Structured Streaming jobs: ingest, raw tail, windowed statistics, live report."""
