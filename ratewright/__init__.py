"""Motor insurance pricing on Apache Spark: from policy and claim records to priced quotes."""

__version__ = "0.1.0"
