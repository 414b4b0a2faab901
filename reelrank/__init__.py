"""Film ratings on Spark: loading, bias models, item similarity, ALS and recommendation lists."""

__version__ = "0.1.0"
