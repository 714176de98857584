"""Where data comes from and goes to: stored layers with declared schemas and
per-write overwrite scope, and the parallel paged-JSON Spark data source."""
