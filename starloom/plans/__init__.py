"""ETL jobs for the disc rental chain: validation, star schema loads, repairs, marts and the daily run."""
