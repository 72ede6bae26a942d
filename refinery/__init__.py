"""Retail data cleaning and sales summaries as Spark DataFrame jobs."""
