"""Job entry points. Each takes a SparkSession and an input location, and returns its result as a DataFrame.

Jobs that also write files take an `output` directory; see `termcast.sources.output.Output`.
"""
