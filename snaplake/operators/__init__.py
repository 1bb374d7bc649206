"""DataFrame -> DataFrame operators over the metrics table and stored pages."""
