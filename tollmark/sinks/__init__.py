"""Writers for exported files, the export log and stored tables.

Writers delete only their own staging folders, so a misconfigured path cannot cause data loss.
"""
