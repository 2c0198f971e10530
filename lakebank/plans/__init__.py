"""Jobs: each function takes ``(spark, root)``, where ``root`` is the folder
holding the bronze tables as ``<entity>.parquet`` (and ``arquivos_landing.parquet``
for landing files kept as a table), and returns the job's result DataFrame."""
