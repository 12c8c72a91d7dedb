"""Spark ML models trained on the fact table. Each is trained only on data from before its cutoff date."""
