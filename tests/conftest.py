"""Makes the shared fixtures of ``spark_fixtures`` available to every test module."""

from spark_fixtures import data_root, odd, sf0001, sf001, sf01, spark

__all__ = ["data_root", "odd", "sf0001", "sf001", "sf01", "spark"]
