"""Table-backed tracking of training runs, metrics and registered model versions."""
