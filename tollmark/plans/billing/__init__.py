"""Reports on the monthly snapshots of tags billed to the sponsoring bank."""
