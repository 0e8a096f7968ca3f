"""Tag replacement reports: billing to the sponsoring bank and time to replacement for contracts."""
