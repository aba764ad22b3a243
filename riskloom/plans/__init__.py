"""Jobs over a data folder: each public function takes ``(spark, folder)`` (and parameters) and
returns a DataFrame; the ``run_*`` jobs also write their outputs."""
