"""DataFrame transformations for profiling, privacy and validation, and the primitives they build on."""
