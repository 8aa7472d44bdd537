"""Multi-stage pipelines that build, register and publish the full data model."""
