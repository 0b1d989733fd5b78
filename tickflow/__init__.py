"""A Spark pipeline that loads price ticks from polled quotes through raw and curated zones into a warehouse."""

__version__ = "0.1.0"
