"""Registry of a vendor's behaviour-change notices, populated from ingested documentation pages and form submissions."""
