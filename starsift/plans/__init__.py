"""Execution planning utilities: size estimation, skew-aware joins and lineage truncation."""
