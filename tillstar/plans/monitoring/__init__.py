"""Pipeline health monitoring: batches, rejected rows, freshness, volumes and scheduled tasks."""
