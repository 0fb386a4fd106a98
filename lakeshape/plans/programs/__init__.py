"""The program dimension and the mappings between programs."""
