"""Credit-risk analytics on Spark: applicant features, drift monitoring, model training and scoring."""

__version__ = "0.1.0"
