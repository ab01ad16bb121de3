"""DataFrame-to-DataFrame transforms, grouped by the layer they build."""
