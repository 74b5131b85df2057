"""Storage for results and intermediate data: the cluster's shared directory and transactional Parquet tables."""
