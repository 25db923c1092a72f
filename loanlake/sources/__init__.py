"""Readers for source data and storage for the tables that the jobs maintain."""
