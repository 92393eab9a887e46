"""Bed-net distribution plans per facility, worker, village and drop folder."""
