"""Daily top-ten pipelines, from segment files to a report, and views of their individual steps."""
