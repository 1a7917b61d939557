"""Structured Streaming jobs: continuous landing of MRR events and workbooks, live movement totals."""
