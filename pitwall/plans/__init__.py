"""The racing jobs: ingestion, presentation, analysis, audits and pipelines."""
