"""Jobs: the operators composed into the ingest, index, search and training dataflows."""
