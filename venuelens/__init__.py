"""venuelens: Spark jobs that clean business-review feeds and report on them."""

__version__ = "0.1.0"
