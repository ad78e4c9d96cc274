"""DataFrame-to-DataFrame operators: cleaning, de-duplication, geocoding,
enrichment, audits, feed handling, run history, classification and scoring."""
