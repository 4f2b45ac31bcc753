"""Structured Streaming jobs: trade bars, per-symbol volatility and a live risk monitor."""
