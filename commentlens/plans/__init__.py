"""Whole stages: log to bronze, bronze to silver, silver to gold, daily upsert, full run."""
