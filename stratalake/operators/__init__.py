"""DataFrame -> DataFrame building blocks shared by the pipelines and reports."""
