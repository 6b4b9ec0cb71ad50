"""Daily pipelines that orchestrate the other packages."""
