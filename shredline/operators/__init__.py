"""DataFrame-to-DataFrame operators: documents, freshness gate, shredding, keyed
tables and change export."""
