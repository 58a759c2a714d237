"""Batch jobs that load the normalized store and build and maintain the star schema."""
