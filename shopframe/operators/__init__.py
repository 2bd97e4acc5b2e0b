"""DataFrame -> DataFrame jobs, grouped by business area."""
