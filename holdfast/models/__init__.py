"""Fitted feature preprocessing, the churn and value models, and their training and persistence."""
