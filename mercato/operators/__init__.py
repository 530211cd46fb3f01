"""Table-level models: staging, intermediate joins, marts, checks, audits and reports."""
