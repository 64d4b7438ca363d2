"""DataFrame transformations shared by loads, checks and reports."""
