"""End-to-end pipelines: settings, shared artifacts and pipeline stages."""
