"""Monitoring for data feeds: key profiling, schema drift, late arrivals and volume anomalies."""
