"""The appointment jobs: enrichment, marts, retention, reports and checks."""
