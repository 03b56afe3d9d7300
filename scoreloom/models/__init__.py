"""Training, evaluation, persistence and scoring of regression models."""
