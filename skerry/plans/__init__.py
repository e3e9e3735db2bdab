"""Query plan utilities for scaling graph jobs: lineage truncation, skew joins and chunking."""
