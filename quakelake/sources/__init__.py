"""Readers and writers for the feed, the bronze, silver and gold tiers, the
scored table and the JDBC serving table."""
