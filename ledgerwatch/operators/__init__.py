"""DataFrame-to-DataFrame operators of the ingestion audit and its operations side."""
