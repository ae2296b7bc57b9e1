"""Publish stored data as typed SQL views in the Spark catalog or an external database."""
