"""Model training jobs. Work that scales with the data runs in Spark; only parameters are collected to the driver."""
