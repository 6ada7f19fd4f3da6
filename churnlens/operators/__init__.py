"""DataFrame-to-DataFrame building blocks of the churn-risk jobs."""
