"""Jobs and reports. Each public function takes ``(spark, data_dir)``, reads the project's
tables below ``data_dir`` and returns a DataFrame; the work stays lazy until the caller acts."""
