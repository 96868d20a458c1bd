"""Jobs that publish models to a warehouse: full builds, incremental loads, repairs and the daily run."""
