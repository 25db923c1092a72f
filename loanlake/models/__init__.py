"""Spark ML models for collections planning."""
