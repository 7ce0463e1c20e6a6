"""Delivered files, stored tables and exports."""
