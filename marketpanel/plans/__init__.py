"""The market pipeline: loads, marts, rankings and reports, composed from the operators."""
