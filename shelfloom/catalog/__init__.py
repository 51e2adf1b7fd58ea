"""Parse the shop's raw pages, responses and staged files into typed rows. This package does not write tables."""
