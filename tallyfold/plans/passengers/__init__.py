"""Jobs for the mixed-type ship passenger dataset: encoding, distributions and survival models."""
