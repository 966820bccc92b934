"""End-to-end jobs. Each public function of the form ``name(spark, data_dir, ...)`` reads the
input tables from ``data_dir`` and returns the job's result as a lazy DataFrame."""
