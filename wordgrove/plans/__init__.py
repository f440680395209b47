"""End-to-end batch pipelines that chain operators from input tables to saved outputs."""
