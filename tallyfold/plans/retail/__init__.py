"""Retail invoice line jobs: ingestion, spend, personas and churn."""
