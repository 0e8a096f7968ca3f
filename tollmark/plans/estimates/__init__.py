"""Approximate reports built on compact, mergeable sketches with bounded error."""
