"""Multi-stage plans: ingestion runs and replays composed from the operators."""
