"""Jobs and reports: each public function takes ``(spark, tables_dir)``,
reads the input tables from that folder and returns a DataFrame."""
