"""Database build jobs: validated load, materialized summary and file layout."""
