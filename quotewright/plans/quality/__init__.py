"""Data-quality checks on bars and option snapshots."""
