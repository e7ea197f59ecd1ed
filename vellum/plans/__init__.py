"""Composite jobs: the nightly run of the warehouse."""
