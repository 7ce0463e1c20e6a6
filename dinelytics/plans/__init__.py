"""Whole jobs: read a data folder, run the steps in order, store and report."""
