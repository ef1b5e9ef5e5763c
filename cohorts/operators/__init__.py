"""DataFrame transformations and models, independent of where their input is stored."""
