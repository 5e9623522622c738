"""The film-catalogue preset: the generic operators composed into the published tables."""
