"""Per-location climate analyses of the fact table: heat, trends, normals and distributions."""
