"""Jobs that write files or tables. All can be rerun, or resumed after an interruption, without creating duplicates.

If ``folder`` is omitted, a job writes to a new folder under the cluster's checkpoint directory.
"""
