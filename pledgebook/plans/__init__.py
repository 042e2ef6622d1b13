"""Job definitions. Each takes a Spark session and an input source, wires readers to operators and returns a DataFrame.

Jobs that write output accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
