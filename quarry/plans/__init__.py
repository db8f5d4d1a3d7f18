"""Reports and jobs. Each module offers report functions over DataFrames and
``run_*`` functions that read the needed tables from a root folder."""
