"""Readers for the rating archive, the catalog and raw text deliveries."""
