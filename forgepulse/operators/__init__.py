"""DataFrame transforms: ingest, staging, marts, dashboards and checks."""
